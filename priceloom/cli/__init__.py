"""Command-line interface with one subcommand per job, each a thin wrapper around the library."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from priceloom.cli.arguments import build_parser
from priceloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with usage on bad arguments, or a one-line error on bad paths."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("priceloom").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"priceloom: {error}") from error
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        raise SystemExit(f"priceloom: {error}") from error
