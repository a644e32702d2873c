"""Lazy DataFrame -> DataFrame building blocks: quality rules, consent and alignment."""
