"""Corpus preparation for language-model training: cleaning, de-duplication,
mixing and tokenisation of large document tables, as Spark jobs."""
