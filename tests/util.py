"""Helpers shared by the tests."""

from __future__ import annotations

import os

import pytest


def table_dirs(data_root: str, names=("sf0.01", "odd")):
    """Existing folders of test tables among ``names``: under the data root or beside it."""
    out = []
    for name in names:
        for base in (data_root, os.path.dirname(data_root.rstrip("/"))):
            path = os.path.join(base, name)
            if os.path.isdir(path):
                out.append(path)
                break
    return out


def dirs_fixture(*names):
    @pytest.fixture(scope="module", params=list(names))
    def tables_dir(request, data_root):
        found = table_dirs(data_root, (request.param,))
        if not found:
            pytest.skip(f"no {request.param} tables")
        return found[0]

    return tables_dir
