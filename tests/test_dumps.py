"""Database dumps: values, statements and dumps that are cut off."""

import gzip

import pytest

from linkweave import schemas
from linkweave.sources.dumps import IncompleteDumpError, import_dumps, read_dump
from linkweave.sources.releases import Releases

END = "-- Dump completed on 2027-01-01\n"
# What stands in a dump for titles that are made up to look like the syntax around them.
TITLES = {
    r"Rock_\'n\'_Roll": "Rock_'n'_Roll",
    r"\"Quoted\"": '"Quoted"',
    r"C:\\new\\\\": "C:\\new\\\\",
    r"\\\'": "\\'",
    r"a\nb\r": "a\nb\r",
    r"),(7,\'x\',0);INSERT INTO `page` VALUES (": "),(7,'x',0);INSERT INTO `page` VALUES (",
    "NULL": "NULL",
    "": "",
    " Кот,猫;\u2028\u0085e\u0301 ": " Кот,猫;\u2028\u0085e\u0301 ",
}
TABLES = {
    "linktarget": "(1,'A',0),(2,NULL,NULL)",
    "redirect": "(3,0,'A','')",
    "pagelinks": "(1,0,2),(NULL,0,2)",
}


def statement(table, values):
    return f"-- a comment\nCREATE TABLE `{table}` (\n  `id` int\n);\nINSERT INTO `{table}` VALUES {values};\n"


def write_dumps(folder, page):
    folder.mkdir()
    for table, values in TABLES.items():
        (folder / f"{table}.sql").write_text(statement(table, values) + END)
    with gzip.open(folder / "page.sql.gz", "wt", newline="") as file:
        file.write(page)


def test_titles_come_back_unchanged(spark, tmp_path):
    rows = [f"({i},'{title}',0,NULL,{i % 2})" for i, title in enumerate(TITLES)]
    write_dumps(tmp_path / "dumps", statement("page", ",".join(rows[:4])) + statement("page", ",".join(rows[4:])) + END)
    store = Releases.fresh(spark, "dump-test")
    import_dumps(spark, str(tmp_path / "dumps"), store)
    got = sorted(map(tuple, store.read("page").collect()))
    assert got == [(i, title, 0, None, i % 2 == 1) for i, title in enumerate(TITLES.values())]
    assert store.read("page").schema == schemas.PAGE
    assert sorted(map(tuple, store.read("linktarget").collect())) == [(1, "A", 0), (2, None, None)]
    assert [tuple(r) for r in store.read("redirect").collect()] == [(3, 0, "A", "")]
    assert store.read("pagelinks").count() == 2


ROWS = "(1,'A',0,'wikitext',0),(2,'B',0,'wikitext',0)"


@pytest.mark.parametrize("cut", [
    statement("page", ROWS),  # between statements
    statement("page", ROWS)[:-12],
    statement("page", "(1,'A',0,'wikitext',0)") + "INSERT INTO `pa",
    statement("page", ROWS)[:-2] + "\n" + END,  # without its semicolon
    statement("page", "(1,'A',0,'wikitext')") + END,  # a value too few
])
def test_dumps_that_are_cut_off_change_nothing(spark, tmp_path, cut):
    write_dumps(tmp_path / "whole", statement("page", ROWS) + END)
    write_dumps(tmp_path / "cut", cut)
    store = Releases.fresh(spark, "dump-test")
    import_dumps(spark, str(tmp_path / "whole"), store)
    with pytest.raises(Exception, match="cut off or malformed|are complete") as error:
        import_dumps(spark, str(tmp_path / "cut"), store)
    assert isinstance(error.value, IncompleteDumpError) or "malformed" in str(error.value)
    assert store.current == 1 and store.read("page").count() == 2


def test_dump_without_rows(spark, tmp_path):
    (tmp_path / "page.sql").write_text("-- nothing here\n" + END)
    assert read_dump(spark, str(tmp_path / "page.sql"), "page", schemas.PAGE).count() == 0
