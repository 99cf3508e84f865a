"""The stock dimension, the two fact tables, and their update logic."""
