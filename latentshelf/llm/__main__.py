"""CLI for the corpus operators: `python -m latentshelf.llm COMMAND TABLE OUTPUT_DIR`."""

from collections.abc import Sequence

from latentshelf.cli import Commands, build_command_parser, run_command
from latentshelf.llm import jobs

COMMANDS: Commands = {
    "archive": jobs.archive_pages,
    "index-archives": jobs.index_archives,
    "label-languages": jobs.label_languages,
    "deduplicate": jobs.deduplicate,
    "cut-passages": jobs.cut_passages,
    "judge-quality": jobs.judge_documents,
    "find-licences": jobs.find_licences,
    "pseudonymize": jobs.hide_personal_data,
    "fingerprint": jobs.fingerprint,
    "encode": jobs.encode_documents,
    "decode": jobs.decode_documents,
    "pack": jobs.pack,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_command_parser(
        COMMANDS, "latentshelf.llm", "Prepare text for language models on Spark."
    )
    run_command(COMMANDS, parser.parse_args(argv))


if __name__ == "__main__":
    main()
