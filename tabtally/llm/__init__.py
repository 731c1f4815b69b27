"""Preparation of text corpora for training language models: filters, de-duplication, packing,
extraction and search over tables of documents, web pages and vectors."""
