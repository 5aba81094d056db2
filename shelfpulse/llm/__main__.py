"""Entry point of ``python -m shelfpulse.llm``."""

from shelfpulse.cli import main
from shelfpulse.llm.cli import build_corpus_parser

if __name__ == "__main__":
    main(parser=build_corpus_parser())
