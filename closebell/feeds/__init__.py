"""Parse raw exchange responses into typed, validated records."""
