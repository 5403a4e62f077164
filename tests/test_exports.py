"""Types inferred from raw export lines, and the form of numbers in them."""

from __future__ import annotations

import random

from tabkit.sources.exports import classify_lines, infer_types

NAMES = ["whole", "big", "real", "day", "note"]
# Made-up export files: comments, headers, blank and damaged lines between the rows.
LINES = ["# exported", ",".join(NAMES), "1,5000000000,2.5,2012-01-31,a", "", "-7, 12 ,NaN,,\"b, \"\"c\"\"\"\r", ",".join(NAMES), "3,4", "9,8,7,2013-02-01,x,surplus"]


def types(spark, lines, names=NAMES):
    rows = [(path, i, line) for path, of in lines.items() for i, line in enumerate(of, 1)]
    random.Random(1).shuffle(rows)
    found = infer_types(spark.createDataFrame(rows, "path string, line_no long, line string").repartition(3), names).collect()
    assert all(names[r.position] == r.column_name for r in found) and len(found) == len(lines) * len(names)
    return {path: [r.data_type for r in sorted(found, key=lambda r: r.position) if r.path == path] for path in lines}


def test_one_cell_decides_the_type_of_its_column(spark):
    bad = {"n/a": "n/a,1,1,2012-01-31,a", "real": "1.5,1,1,2012-01-31,a", "wide": "5000000000,1,1,2012-01-31,a", "day": "1,1,1,2012-01-31 x,a"}
    found = types(spark, {"good": LINES, "empty": LINES[:2], **{name: [*LINES, line] for name, line in bad.items()}})
    usual = ["int", "bigint", "double", "date", "string"]
    assert found["good"] == usual and found["empty"] == ["string"] * 5
    assert found["n/a"] == ["string", *usual[1:]] and found["real"] == ["double", *usual[1:]]
    assert found["wide"] == ["bigint", *usual[1:]] and found["day"] == [*usual[:3], "string", "string"]


def test_numbers_with_a_type_suffix_are_text(spark):
    cells = ["1.5d", "2f", "3L", "1e5", ".5", "-inf", "nan", " 7 ", "0x1", "1.2.3"]
    df = spark.createDataFrame([("a", i, c) for i, c in enumerate(cells, 2)], "path string, line_no long, line string")
    kinds = {r.line: r.kind for r in classify_lines(df, [("x", "double")]).collect()}
    assert [c for c in cells if kinds[c] == "row"] == ["1e5", ".5", "-inf", "nan", " 7 "]
    assert types(spark, {"a": cells}, ["x"]) == {"a": ["string"]} and types(spark, {"a": ["1", "1e5"]}, ["x"]) == {"a": ["double"]}


def test_types_at_their_bounds(spark):
    cells = {
        "int": ["2147483647", " -2147483648 ", "+007"], "bigint": ["2147483648", "-2147483649", "9223372036854775807"],
        "double": ["9223372036854775808", "5.", "-1e-5", "1e400"], "date": ["2012-02-29", "+12012-01-31", "-2012-01-31"],
        "string": ["2012-02-30", "2012-1-31", "2012-01-31 ", " 2012-01-31", "2012-01", "1-2-3", "7 7", "+", "-"],
    }
    found = types(spark, {c: [c] for of in cells.values() for c in of}, ["x"])
    assert found == {c: [t] for t, of in cells.items() for c in of}


def test_files_without_values_and_lines_without_text_or_path(spark):
    rows = [(None, 1, "1"), (None, 2, "1"), ("a", 1, None), ("b", 1, "# exported"), ("c", 2, "1.5"), ("c", None, None)]
    found = infer_types(spark.createDataFrame(rows, "path string, line_no long, line string"), ["x"]).collect()
    assert {r.path: r.data_type for r in found} == {None: "int", "a": "string", "b": "string", "c": "double"}


def test_each_value_is_made_once_for_all_types(spark):
    lines = spark.createDataFrame([("a", 1, "1")], "path string, line_no long, line string")
    plan = infer_types(lines, ["x"])._jdf.queryExecution().optimizedPlan().toString()
    (aggregate,) = (line for line in plan.splitlines() if "Aggregate [path" in line)
    assert "_skip" not in aggregate and "from_csv" not in aggregate
