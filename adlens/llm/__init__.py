"""Operators for preparing text corpora: deduplication, decontamination, language and toxicity
scores, licence notices, URL filters, token counts, mixing, token files and vector search."""
