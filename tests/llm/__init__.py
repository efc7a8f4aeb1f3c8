"""Tests for the corpus operators. Tokenizer tests require TOKENIZER_DIR."""
