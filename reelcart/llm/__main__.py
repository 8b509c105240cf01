"""Command-line entry point for corpus jobs: ``python -m reelcart.llm JOB DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from reelcart import cli
from reelcart.llm import jobs

JOBS = (
    jobs.extract_page_texts,
    jobs.identify_languages,
    jobs.grade_documents,
    jobs.remove_repeated_lines,
    jobs.group_near_duplicates,
    jobs.group_similar_embeddings,
    jobs.find_benchmark_leaks,
    jobs.find_collocations,
    jobs.score_documents,
    jobs.find_hard_negatives,
    jobs.format_conversations,
    jobs.tokenize_documents,
    jobs.shard_documents,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, write its output to the ``<job>_result`` table and return the exit code."""
    return cli.main(
        argv, cli.build_job_parser("reelcart.llm", "Prepare a text corpus.", JOBS)
    )


if __name__ == "__main__":
    sys.exit(main())
