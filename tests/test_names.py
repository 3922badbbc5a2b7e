import pytest

from tablelab.plans import names
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [(names.name_records, names.NAME_RECORDS_SQL),
                                       (names.births_by_year, names.BIRTHS_BY_YEAR_SQL),
                                       (names.popular_names, names.POPULAR_NAMES_SQL)])
def test_same_as_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, data_dir), sql, data_dir) > 0


def test_lines_of_every_kind(spark):
    # Made-up files with quotes, odd line ends, broken lines and names that look like missing values.
    text = ('NA,F,5\r\n"Doe, Jo",M,7\n\n"Al ""Ace""",M,1\n  Ann ,F,+2\nx,F\nx,F,1,\nx,F,one\nx,F,1.5\n"open,F,3\n,X,4\n'
            'Ann,F,99999999999999999999\nZoé,,6')
    files = [("a/yob1990.txt", text), ("a/State1990.txt", "A,F,1"), ("a/b.txt", "A,F,1"), ("a/yob1990.TXT", "A,F,1"),
             ("yob2001.txt", ""), ("yob2002.txt", None)]
    got = names.parse_name_files(spark.createDataFrame(files, "path string, content string")).collect()
    assert [tuple(r)[1:] for r in got] == [
        (1990, "NA", "F", 5), (1990, "Doe, Jo", "M", 7), (1990, 'Al "Ace"', "M", 1), (1990, "  Ann ", "F", 2),
        (1990, "", "X", 4), (1990, "Zoé", "", 6)]
