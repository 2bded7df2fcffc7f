"""Tests for the resumable campaign cycle and its command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from scorewright import cli
from scorewright.plans import cycle


def test_cli_options_use_job_parameter_types_and_defaults():
    arguments = [
        "intent_prediction_job",
        "--input-dir",
        "in",
        "--hidden",
        "8",
        "4",
        "--as-of",
        "2020-02-29",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert (options.hidden, options.as_of, options.output_dir) == (
        [8, 4],
        date(2020, 2, 29),
        None,
    )
