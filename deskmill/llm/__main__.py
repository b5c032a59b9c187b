"""Run a corpus report from the command line: `python -m deskmill.llm near_duplicates /data`."""

from deskmill.cli import main
from deskmill.llm import queries

REPORTS = (
    queries.document_languages,
    queries.formatted_conversations,
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.near_duplicates,
    queries.source_mix,
    queries.pseudonymized_documents,
    queries.document_licenses,
    queries.archived_pages,
)

if __name__ == "__main__":
    main(plans={report.__name__: report for report in REPORTS})
