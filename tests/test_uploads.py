"""CSV bodies parsed into cells and columns found by alias."""

from lurelens.sources.uploads import column_key, conform_columns, guess_separator, parse_body, parse_uploads

FILES = [
    # Made-up uploads in several shapes.
    (1, ",", False, "test_id,text\r\nT-1,hello world\r\nT-2,\"quoted, with \"\"quotes\"\"\nand newline\"\r\n"),
    (2, ";", False, "﻿original_text;language\nciao mondo;it\n\nsecond row;en\n"),
    (3, ",", True, "first line of data\nsecond,line,extra\n"),
    (4, "auto", False, "message\tplatform\nhi there\tx.example\n"),
    (5, ",", False, "This header is really a sentence of text\nand this is data\n"),
    (6, ",", False, "Content,Lang,User,Created_At,Keywords,Link\n"),
    (7, ",", False, "cell_a,cell_b\nfoo,\nbar,baz,qux\n"),
]


def test_parse_body_shapes():
    assert parse_body(FILES[0][3], ",", False) == (
        ["test_id", "text"], [["T-1", "hello world"], ["T-2", 'quoted, with "quotes"\nand newline']])
    assert parse_body(FILES[1][3], ";", False) == (["original_text", "language"], [["ciao mondo", "it"], ["second row", "en"]])
    names, rows = parse_body(FILES[2][3], ",", True)
    assert names == ["0", "1", "2"] and rows[0] == ["first line of data"]
    assert parse_body(FILES[4][3], ",", False) == (["0"], [["This header is really a sentence of text"], ["and this is data"]])
    assert guess_separator("message\tplatform") == "\t"
    assert guess_separator('"a;b",c,d') == ","


def test_column_key():
    assert column_key(" Created-At ") == "created_at"
    assert column_key("ORIGINAL TEXT") == "original_text"


def test_cells_and_roles(spark):
    files = spark.createDataFrame(FILES, "file_id long, sep string, no_header boolean, body string")
    cells = parse_uploads(files).cache()
    data = cells.filter("source_row >= 1")
    f7 = sorted((r.source_row, r.column_index, r.column_name, r.value) for r in data.filter("file_id = 7").collect())
    assert f7 == [(1, 1, "cell_a", "foo"), (1, 2, "cell_b", ""), (1, 3, "2", ""), (2, 1, "cell_a", "bar"),
                  (2, 2, "cell_b", "baz"), (2, 3, "2", "qux")]
    roles = {(r.file_id, r.role): r.column_name for r in conform_columns(cells).collect()}
    assert roles[(1, "text")] == "text" and roles[(1, "id")] == "test_id"
    assert roles[(2, "text")] == "original_text" and roles[(2, "language")] == "language"
    assert roles[(3, "text")] is None
    assert roles[(4, "text")] == "message" and roles[(4, "url")] == "platform"
    assert roles[(5, "text")] == "0"
    assert roles[(6, "author")] == "User" and roles[(6, "date")] == "Created_At" and roles[(6, "keywords")] == "Keywords"
    assert roles[(7, "text")] is None
    assert len(roles) == 7 * 7


def test_upload_rows_modes(spark):
    from lurelens.plans.inference_jobs import upload_rows

    files = spark.createDataFrame(FILES, "file_id long, sep string, no_header boolean, body string")
    cells = parse_uploads(files).cache()
    column = {(r.file_id, r.source_row): r for r in upload_rows(cells, "column").collect()}
    assert column[(1, 1)].text == "hello world" and column[(1, 1)].test_id == "T-1"
    assert column[(2, 1)].language == "it" and column[(2, 1)].source_column == "original_text"
    assert column[(4, 1)].url == "x.example"
    assert (3, 1) not in column and (7, 1) not in column
    cells_mode = sorted((r.file_id, r.source_row, r.source_column, r.text) for r in upload_rows(cells, "cells").collect()
                        if r.file_id in (3, 7))
    assert (7, 1, "cell_a", "foo") in cells_mode and (7, 2, "2", "qux") in cells_mode
    assert all(t != "" for _, _, _, t in cells_mode)
    auto = upload_rows(cells, "auto").collect()
    assert {r.file_id for r in auto} >= {1, 2, 3, 4, 5, 7}
