"""Preparation of text corpora for language-model training: sharding, filtering, deduplication
and tokenization of whole tables as Spark jobs."""
