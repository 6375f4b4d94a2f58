"""Command-line interface: ``python -m saldora --warehouse FOLDER COMMAND ...``."""

from __future__ import annotations

from collections.abc import Sequence

from saldora.cli.arguments import build_parser
from saldora.session import build_session
from saldora.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if input was rejected."""
    args = build_parser().parse_args(argv)
    return (
        args.handler(Warehouse(build_session(args.master), args.warehouse), args) or 0
    )
