"""Fault injection to simulate job failures around table commits."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from costloom.sources.files import HadoopFolder


@contextmanager
def stopped_at(publication: int, *, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before (or ``after``) the n-th table version commit."""
    create_text = HadoopFolder.create_text
    commit_counter = count(1)

    def create_text_or_fail(folder: HadoopFolder, name: str, text: str) -> None:
        should_fail = next(commit_counter) == publication
        if after or not should_fail:
            create_text(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFolder, "create_text", create_text_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
