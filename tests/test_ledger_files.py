"""Line numbers of ledger files that several tasks read in blocks."""

import pathlib

from folio.sources import files as src


def test_line_numbers_equal_those_of_a_plain_read(spark, scratch):
    texts = {
        "long": "\n".join(f"{i} /in/scan {i}.pdf" + " x" * (i % 50) for i in range(3000)),
        "a b+é": "1 /in/a.pdf\r\n\n2 /in/b.pdf\r\n",
        "empty": "",
        "blank": "\n\n \n5 /in/c.pdf",
    }
    for name, text in texts.items():
        pathlib.Path(scratch, name).write_text(text, encoding="utf-8", newline="")
    conf = {"spark.sql.files.maxPartitionBytes": "10000", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        assert spark.read.text(scratch).rdd.getNumPartitions() > 5
        rows = src.read_ledger_text(spark, scratch).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    found = {(r.ledger_file.rsplit("/", 1)[-1], r.line_no, r.value) for r in rows}
    expected = {(name, i, line) for name, text in texts.items() for i, line in enumerate(text.split("\n") if text else [], 1)}
    assert found == expected and len(rows) == len(expected)
    assert src.read_ledger_text(spark, f"{scratch}/none").count() == 0
