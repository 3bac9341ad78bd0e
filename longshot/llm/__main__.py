"""CLI for the corpus reports: `python -m longshot.llm REPORT CORPUS_FOLDER [--output PATH]`."""

from longshot.cli import main
from longshot.llm import reports

REPORTS = (
    reports.page_texts,
    reports.document_quality,
    reports.toxicity_scores,
    reports.license_findings,
    reports.near_duplicate_groups,
    reports.embedding_duplicates,
    reports.repeated_passages,
    reports.benchmark_overlap,
    reports.source_mix,
    reports.formatted_chats,
)

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
