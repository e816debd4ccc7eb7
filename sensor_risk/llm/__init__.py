"""Text-corpus operators for preparing training data of language models."""
