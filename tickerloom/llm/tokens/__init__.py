"""Text tokenization and compact storage of token ids."""
