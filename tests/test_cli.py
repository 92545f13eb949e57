"""The command line runs a read model and a change-set job and writes their results."""

from __future__ import annotations

import os
import tempfile

from kontor.__main__ import JOBS, STREAMS, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = set(capsys.readouterr().out.split())
    assert listed == set(JOBS) | set(STREAMS)
