"""Preparing text corpora for language-model training.

Near-duplicate and line deduplication, tokenisation, chat formatting, licence
recognition, main-text extraction, quality scoring, benchmark decontamination and
WARC archives.  Every operator takes and returns DataFrames; ``queries`` applies
each one to the tables of a folder.
"""
