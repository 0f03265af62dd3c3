"""CLI entry point for the corpus reports: `python -m roundstats.llm <report> <data folder> [options]`."""

from roundstats import cli
from roundstats.llm import reports

REPORTS = (
    reports.page_texts,
    reports.repetition_verdicts,
    reports.predicted_languages,
    reports.backoff_scores,
    reports.near_copies,
    reports.benchmark_overlap,
    reports.conversation_digests,
    reports.packed_pieces,
    reports.token_file_index,
    reports.document_shards,
)
PARSER = cli.build_parser(
    {report.__name__: report for report in REPORTS},
    "python -m roundstats.llm",
    "Spark reports on a training corpus.",
)

if __name__ == "__main__":
    cli.main(parser=PARSER)
