"""Line dedup: what stays, what goes, and the alignment."""

from __future__ import annotations

from helioframe.llm.lines import LineDedup, patience, remove_shared_lines, runs

from .conftest import ODD

A, B, C, D = (f"line {x} with enough letters to count" for x in "abcd")


def texts(df) -> dict:
    return {r.doc_id: (r.text, r.n_removed) for r in df.collect()}


def test_later_documents_lose_common_blocks(made):
    docs = made([(1, f"{A}\nshort\n{B}"), (2, f"{C}\n{A}\nshort\n{D}"), (3, f"{C}\nown"), (4, "short\nown")])
    assert texts(remove_shared_lines(docs)) == {1: (f"{A}\nshort\n{B}", 0), 2: (f"{C}\n{D}", 2), 3: ("own", 1), 4: ("short\nown", 0)}


def test_frequent_lines_stay_once(made):
    docs = made([(i, f"{A}\nown {i}") for i in range(20)])
    got = texts(remove_shared_lines(docs, LineDedup(rare=5)))
    assert got == {0: (f"{A}\nown 0", 0)} | {i: (f"own {i}", 1) for i in range(1, 20)}


def test_odd_rows_pass_unchanged(made):
    docs = made([*enumerate(ODD), (None, A), (50, f"{B}\n{B}"), (50, f"{B}\n{B}")])
    got = remove_shared_lines(docs)
    assert got.columns[:5] == docs.columns[:5]
    assert sorted(map(str, (r.text for r in got.collect()))) == sorted(map(str, (r.text for r in docs.collect())))
    assert remove_shared_lines(docs.limit(0)).count() == 0


def test_patience_keeps_the_order():
    assert patience([1, 2, 3, 4], [9, 1, 2, 8, 4]) == [(0, 1), (1, 2), (3, 4)]
    assert len(patience([1, 2, 3], [3, 1, 2])) == 2
    assert patience([5, 5, 1], [5, 5, 1]) == [(0, 0), (1, 1), (2, 2)]
    assert patience([], [1]) == []


def test_short_lines_form_blocks(made):
    verse = "\n".join(f"verse {i}" for i in range(8))
    docs = made([(1, f"{verse}\n\nend"), (2, f"new\n\n{verse}\n\nown"), (3, verse), (4, "verse 3\nelse"), (5, "tiny"), (6, "tiny")])
    assert texts(remove_shared_lines(docs)) == {1: (f"{verse}\n\nend", 0), 2: ("new\n\nown", 9), 3: ("", 8), 4: ("verse 3\nelse", 0), 5: ("tiny", 0), 6: ("", 1)}


def test_runs_cover_every_block_of_the_least_size():
    assert runs([40, 5, 5], 30) == [(0, 1), (0, 2), (0, 3)]
    assert runs([20, 5, 20], 30) == [(0, 3)]
    assert runs([10, 10], 30) == []


def test_frequency_does_not_change_what_goes(made):
    docs = made([(0, f"{A}\nown\nshort\n{B}"), *((i, f"{A}\nnew {i}\nshort\nelse {i}\n{B}") for i in range(1, 20))])
    want = {0: (f"{A}\nown\nshort\n{B}", 0)} | {i: (f"new {i}\nelse {i}", 3) for i in range(1, 20)}
    assert texts(remove_shared_lines(docs, LineDedup(rare=5))) == texts(remove_shared_lines(docs, LineDedup(rare=100))) == want


def test_shared_lines_go_even_if_the_first_holder_cannot_be_aligned(made):
    docs = made([(1, f"{A}\none\n{A}\n{B}\n{C}"), (2, f"{A}\ntwo"), (3, f"{A}\nthree"), (4, f"{C}\nfour\n{B}")])
    assert texts(remove_shared_lines(docs)) == {1: (f"{A}\none\n{A}\n{B}\n{C}", 0), 2: ("two", 1), 3: ("three", 1), 4: ("four", 2)}


def test_columns_of_any_name_are_passed_on(made):
    docs = made([A, f"{A}\n{B}"]).selectExpr("*", "doc_id _cut", "doc_id _row")
    got = remove_shared_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_removed"]
    assert {(r.doc_id, r.text, r.print, r._cut, r._row) for r in got.collect()} == {(0, A, "x", 0, 0), (1, B, "x", 1, 1)}
