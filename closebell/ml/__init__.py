"""The next-return model: labelling, scaling, training, evaluation and persistence."""
