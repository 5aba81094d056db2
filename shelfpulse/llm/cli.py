"""Run one of the jobs that prepare a text corpus.

A table is a path, or db:TABLE:KEY[,KEY...] together with --connection.
"""

import argparse

from shelfpulse.cli import build_parser
from shelfpulse.llm import jobs

COMMANDS = (
    jobs.drop_copies,
    jobs.group_embeddings,
    jobs.cut_repeats,
    jobs.train_quality,
    jobs.keep_good,
    jobs.train_toxicity,
    jobs.rate_toxicity,
    jobs.find_secrets,
    jobs.redact,
    jobs.mix,
    jobs.pack,
    jobs.shard,
    jobs.index_corpus,
    jobs.search_corpus,
)

OPTION_HELP = {
    "balance": "bytes or rows",
    "budget": "size of the mix, as a multiple of the words in the corpus",
    "capacity": "most tokens in a sequence",
    "coordinates": "length of a MinHash signature",
    "cosine": "least cosine of two near copies",
    "dimensions": "columns to lay the shards out by",
    "docs": "table with doc_id and text",
    "embeddings": "table with vec_id and embedding",
    "end_id": "token that ends each document",
    "entropy": "entropy of the sources' weights, as a share of that of equal weights",
    "index": "folder of the index",
    "k": "number of documents for each query",
    "label": "column of the labels, each 0 or 1",
    "labels": "table with doc_id and the labels",
    "max_epochs": "how often a source may be read at most",
    "miss_chance": "chance of overlooking a pair right at the least similarity",
    "model": "folder of the model",
    "output": "new folder for the shards",
    "percent": "least Jaccard similarity of two near copies",
    "queries": "table with query_id and text",
    "rows": "most labelled documents to learn from",
    "seed": "seed of the draw",
    "shards": "number of shards",
    "shingle_words": "words in a shingle",
    "text_bytes": "most bytes of text to learn from",
    "threshold": "least score of a document that stays",
    "tokenizer": "JSON file of a tokenizer, on this machine",
    "window": "least number of words in a repeated passage",
    "within": "column in which two vectors must agree to be compared",
}


def build_corpus_parser() -> argparse.ArgumentParser:
    """Build the argument parser for ``python -m shelfpulse.llm``."""
    return build_parser("shelfpulse.llm", __doc__, COMMANDS, OPTION_HELP)
