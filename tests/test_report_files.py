import random

from boundshift.sources.report_files import read_report_files


def test_lines_of_files_come_back_unchanged(spark, tmp_path):
    # Made-up files with broken text, marks and line ends.
    dice = random.Random(6)
    long = [bytes(dice.choices(b'ab;"\r \xff\xe4', k=dice.randint(0, 60))) for _ in range(20_000)]
    files = {
        "a/results_1990.csv": long, "a/b/mit Lücke+100%.csv": [b"\xef\xbb\xbfeins", b"", b"", b"\xef\xbb\xbfzwei\r"], "plain.csv": [b'"open', b'quote"', b"same", b"same"],
        "marked.csv": [b"\xef\xbb\xbf" + long[0], *long], "only_feed.csv": [b""],
    }
    for i, (name, lines) in enumerate(files.items()):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"\n".join(lines) + (b"\n" if i != 1 else b""))  # one file ends without a line feed
    (tmp_path / "empty.csv").write_bytes(b"")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    try:
        parts = spark.read.text(f"{tmp_path}/marked.csv").select("_metadata.file_block_start").distinct().count()
        got = {(r.file_name, r.line_no): bytes(r.line) for r in read_report_files(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert parts > 5
    assert got == {(name, i): line for name, lines in files.items() for i, line in enumerate(lines, 1)}
