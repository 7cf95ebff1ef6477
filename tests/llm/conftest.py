"""Fixtures for edge-case and empty text datasets."""

import pytest

from tests.llm.support import prose, write_tables


@pytest.fixture(scope="session")
def odd_texts(tmp_path_factory):
    """A dataset with nulls in every column, empty and very long texts, and duplicate rows and ids."""
    rows = [(n, f"Shared footer\n{prose(n)}", "aa", "site", 1) for n in range(40)]
    rows += [
        (None, prose(50), "aa", "site", 1),
        (51, None, "aa", "site", 1),
        (52, prose(52), None, "site", 1),
        (53, f"Shared footer\n{prose(53)}", "aa", None, 1),
        (54, prose(54), "aa", "site", None),
        (None, None, None, None, None),
        (55, "", "aa", "site", 0),
        (56, " \n\t\n", "aa", "site", 4),
        (57, prose(57, 30_000), "aa", "site", 1),
        (58, "x" * 300_000, "aa", "site", 1),
        (59, "Shared footer", "aa", "site", 1),
        (1, prose(60), "aa", "site", 1),
        *rows[:3],
    ]
    labels = [(n, n % 2, n % 3 // 2) for n in range(60)]
    labels += [(None, 1, 1), (1, None, None), (1, 0, 1)]
    items = [
        (1, prose(7, 20)),
        (1, prose(8, 20)),
        (None, prose(9, 20)),
        (2, None),
        (3, ""),
    ]
    data_dir = tmp_path_factory.mktemp("odd_texts")
    return write_tables(data_dir, documents=rows, labels=labels, benchmark=items)


@pytest.fixture(scope="session")
def no_texts(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("no_texts"))
