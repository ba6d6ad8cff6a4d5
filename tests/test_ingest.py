"""CSV parsing, validation, quarantine, the delivery merge and the reports'
text round trip, on small made-up deliveries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from podium.plans import batch, ingest
from podium.sources import delimited
from podium.sources.tables import ENTRY_COLUMNS, ENTRY_LINES_SCHEMA

HEADER = '"ID","Name","Sex","Age","Team","NOC","Games","Year","Season","City","Sport","Event","Medal"'

# Made-up delivery lines, including broken ones.
LINES = [
    (1, HEADER),
    (2, '7,"Ann ""Quick"" Lee","F",24,"Aria","ARI","1988 Summer",1988,"Summer","Port","Athletics","Athletics Women\'s 100 metres, Final","Gold"'),
    (3, '8,"Bo Ek","M",NA,"Aria","ARI","1988 Summer",1988,"Summer","Port","Rowing","Rowing Men\'s Eights","NA"'),
    (4, '9,"Cy","M",21,"Aria","ARI","1988 Summer",1988,"Summer","Port","Rowing"'),
    (5, '10,"Di","F",twenty,"Aria","ARI","1988 Summer",1988,"Summer","Port","Rowing","Rowing Women\'s Pairs","NA"'),
    (6, '11,"Ed","M",30,"Aria","ARI","1988 Summer",1988?,"Summer","Port","Rowing","Rowing Men\'s Pairs","NA"'),
    (7, '12,"Fa","F",30,"Aria","ARI","1988 Summer",1988,"Summer","Port","Rowing","Rowing Women\'s Pairs","gold"'),
    (8, '13,"  Gus  ","X",30,"Aria","ARI","1988 Summer",1988,"Summer","Port","Rowing","Rowing Men\'s Pairs","NA"'),
    (9, '14,"  Hal  ","M",30,"Aria","ARI","1988 Summer",1988,"Summer","Port","Rowing","Rowing Men\'s Pairs","NA",extra'),
    (10, '8,"Bo Ek","M",NA,"Aria","ARI","1988 Summer",1988,"Summer","Port","Rowing","Rowing Men\'s Eights","Bronze"'),
]


def lines_frame(spark, rows=LINES, base=dt.datetime(2020, 1, 1)):
    data = [
        (line_id, "results_1988_summer_b000.csv", line_id, base + dt.timedelta(days=line_id), text)
        for line_id, text in rows
    ]
    return spark.createDataFrame(data, ENTRY_LINES_SCHEMA)


def test_scan_strings(spark):
    rows = {r["line_id"]: r for r in delimited.scan_strings(lines_frame(spark)).collect()}
    assert 1 not in rows
    assert rows[2]["name"] == 'Ann "Quick" Lee'
    assert rows[2]["event"] == "Athletics Women's 100 metres, Final"
    assert rows[3]["age"] == "NA" and rows[3]["medal"] == "NA"
    assert rows[4]["sport"] == "Rowing" and rows[4]["event"] is None and rows[4]["medal"] is None
    assert rows[8]["name"] == "  Gus  "
    assert rows[9]["medal"] == "NA"


def test_scan_typed(spark):
    rows = {r["line_id"]: r for r in delimited.scan_typed(lines_frame(spark)).collect()}
    assert rows[2]["id"] == 7 and rows[2]["age"] == 24 and rows[2]["year"] == 1988
    assert rows[3]["age"] is None and rows[3]["medal"] is None
    assert rows[5]["age"] is None
    assert rows[6]["year"] is None
    assert rows[7]["medal"] == "gold"


def test_ingest_validates_and_quarantines(spark):
    valid, bad = ingest.ingest(lines_frame(spark))
    good = {r["line_id"]: r for r in valid.collect()}
    assert sorted(good) == [2, 3, 10]
    assert good[3]["age"] is None and good[3]["medal"] is None
    assert good[2]["received_at"] == dt.datetime(2020, 1, 3)
    assert valid.columns == [*ENTRY_COLUMNS, "line_id", "received_at"]
    reasons = {r["line_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {
        4: "field_count",
        5: "age_not_integer",
        6: "year_not_four_digits",
        7: "medal_not_recognised",
        8: "sex_not_f_or_m",
        9: "field_count",
    }


def test_records_with_another_number_of_fields_are_misfits(spark):
    # Made-up records of three fields, with a quoted comma, stray quotes and empty fields.
    lines = ['a,"b,c",d', 'a,6" tall,"d,e"', 'a,,""', '"x""y",z', "a,b,c,d", ""]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    record = delimited.parse_record("line", ["p", "q", "r"]).alias("_r")
    parsed = df.select("i", F.inline(F.array(F.struct(record)))).orderBy("i")
    assert [r["_r"]["misfit"] is None for r in parsed.collect()] == [True, True, True, False, False, True]
    text = parsed.select(*[delimited.text_field(F.col("_r"), f, ["p", "q", "r"]) for f in "pqr"]).collect()
    assert [tuple(r) for r in text[:4]] == [("a", "b,c", "d"), ("a", '6" tall', "d,e"), ("a", "", ""), ('x"y', "z", None)]
    assert tuple(text[5]) == (None, None, None)


def test_stray_quotes_and_empty_text_are_valid(spark):
    # Made-up records with a quote inside a bare field and with empty team names.
    rows = [
        (2, '7,Al 6" tall,M,24,Aria,ARI,1988 Summer,1988,Summer,Port,Rowing,"Rowing, Men",NA'),
        (3, '8,"Bo","M",30,"","ARI","1988 Summer",1988,"Summer",,"Rowing","Rowing, Men","Gold"'),
        (4, '9,"Cy","M",,"","ARI","1988 Summer",1988,"Summer","Port","Rowing","Rowing, Men","NA"'),
    ]
    valid, bad = ingest.ingest(lines_frame(spark, rows))
    got = {r["athlete_id"]: r for r in valid.collect()}
    assert got[7]["name"] == 'Al 6" tall' and got[7]["event"] == "Rowing, Men"
    assert got[8]["team"] == "" and got[8]["city"] == ""
    assert [(r["line_id"], r["reason"]) for r in bad.collect()] == [(4, "age_not_integer")]


def test_latest_delivery_wins_and_merge_is_idempotent(spark, scratch_dir):
    table = os.path.join(scratch_dir, "entries")
    start = [
        (8, "Bo Ek", "M", None, "Aria", "ARI", "1988 Summer", 1988, "Summer", "Port", "Rowing",
         "Rowing Men's Eights", None),
        (99, "Zed", "F", 22, "Aria", "ARI", "1992 Summer", 1992, "Summer", "Port", "Rowing",
         "Rowing Women's Pairs", None),
        (99, "Zed", "F", 22, "Aria", "ARI", "1992 Summer", 1992, "Summer", "Port", "Rowing",
         "Rowing Women's Pairs", None),
    ]
    schema = ", ".join(f"{c} {t}" for c, t in zip(ENTRY_COLUMNS, [
        "bigint", "string", "string", "int", "string", "string", "string", "int", "string", "string",
        "string", "string", "string"]))
    ingest.write_entries_table(spark.createDataFrame(start, schema), table)
    once = sorted(map(tuple, ingest.merge_delivery(spark, table, lines_frame(spark)).collect()), key=repr)
    twice = sorted(map(tuple, ingest.merge_delivery(spark, table, lines_frame(spark)).collect()), key=repr)
    assert once == twice
    by_key = {}
    for r in once:
        by_key.setdefault((r[0], r[6], r[11]), []).append(r)
    assert len(by_key[(8, "1988 Summer", "Rowing Men's Eights")]) == 1
    assert by_key[(8, "1988 Summer", "Rowing Men's Eights")][0][12] == "Bronze"
    assert len(by_key[(99, "1992 Summer", "Rowing Women's Pairs")]) == 2
    assert len(once) == 4


def test_a_merge_moves_the_entries_once(spark, capsys):
    # Made-up delivery: the same key three times, the latest record twice, and a stored row twice.
    valid, _ = ingest.ingest(lines_frame(spark))
    one = valid.where("athlete_id = 7").limit(1)
    stored = one.withColumn("medal", F.lit("old"))
    late = one.withColumns({"medal": F.lit("new"), "received_at": F.col("received_at") + F.expr("interval 1 day")})
    current = stored.unionAll(stored.withColumn("athlete_id", F.lit(8))).unionAll(stored.withColumn("athlete_id", F.lit(8)))
    merged = ingest.merged_entries(current, late.unionAll(one).unionAll(late))
    assert sorted((r["athlete_id"], r["medal"]) for r in merged.collect()) == [(7, "new"), (8, "old"), (8, "old")]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        ids = spark.range(9).selectExpr(*[f"cast(id as {f.dataType.simpleString()}) {f.name}" for f in valid.schema if f.name != "received_at"], "timestamp_seconds(id) received_at")
        ingest.merged_entries(ids, ids).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_a_merge_keeps_entries_without_games(spark, scratch_dir):
    # Made-up entries: one stored without games, one delivered with empty games.
    table = os.path.join(scratch_dir, "entries")
    valid, _ = ingest.ingest(lines_frame(spark))
    stored = ingest.latest_per_key(valid).where("athlete_id = 7").withColumn("games", F.lit(None).cast("string"))
    assert stored.count() == 1
    ingest.write_entries_table(stored, table)
    lines = lines_frame(spark, [(2, '8,"Bo","M",30,"Aria","ARI","",1988,"Summer","Port","Rowing","Rowing, Men","Gold"')])
    got = ingest.merge_delivery(spark, table, lines).collect()
    assert sorted((r["athlete_id"], r["games"]) for r in got) == [(7, None), (8, "")]
    assert ingest.merged_entries(stored, stored).count() == 1


def test_a_merge_reads_only_the_games_it_touches(spark, scratch_dir):
    # Made-up entries of two games. A file that can't be read stands in for the rows of the games without a delivery.
    table = os.path.join(scratch_dir, "entries")
    valid, _ = ingest.ingest(lines_frame(spark))
    stored = ingest.latest_per_key(valid).where("athlete_id = 7")
    other = stored.withColumn("games", F.lit("1900 Summer"))
    ingest.write_entries_table(stored.unionAll(other), table)
    folder = other.select(ingest._folder()).first()[0]
    broken = os.path.join(table, f"{ingest.PARTITION}={folder}", "broken.parquet")
    with open(broken, "w") as f:
        f.write("not a table")
    merged = ingest.merge_delivery(spark, table, lines_frame(spark))
    os.remove(broken)
    spark.catalog.refreshByPath(table)
    rows = ingest.read_entries_table(spark, table).collect()
    assert len(rows) == valid.select(*ingest.ENTRY_KEY).distinct().count() + 1 and merged.columns == ENTRY_COLUMNS
    # A delivery without valid lines leaves the table as it is.
    empty = spark.createDataFrame([], ENTRY_LINES_SCHEMA)
    assert sorted(map(tuple, ingest.merge_delivery(spark, table, empty).collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_an_interrupted_merge_is_finished_by_the_next(spark, scratch_dir):
    table = os.path.join(scratch_dir, "entries")
    valid, _ = ingest.ingest(lines_frame(spark))
    # The entries exist in full beside the table, and the table has lost them.
    whole = ingest.latest_per_key(valid)
    ingest.write_entries_table(whole, ingest.staged_path(table))
    ingest.write_entries_table(whole.where("athlete_id = 7"), table)
    nothing = lines_frame(spark, LINES[:1])
    got = ingest.merge_delivery(spark, table, nothing)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    # An incomplete stage is left alone.
    ingest.write_entries_table(whole.where("athlete_id = 7"), ingest.staged_path(table))
    os.rename(f"{ingest.staged_path(table)}/_SUCCESS", f"{ingest.staged_path(table)}/_unfinished")
    assert ingest.merge_delivery(spark, table, nothing).count() == whole.count()


def test_staged_entries_are_copied_in_small_parts(spark, scratch_dir, monkeypatch):
    # Made-up entries of one games, staged in 20 files.
    table = os.path.join(scratch_dir, "entries")
    valid, _ = ingest.ingest(lines_frame(spark))
    one = valid.where("athlete_id = 7").limit(1).drop("athlete_id")
    rows = spark.range(0, 200, 1, 20).withColumnRenamed("id", "athlete_id").crossJoin(F.broadcast(one)).select(*ENTRY_COLUMNS)
    rows.withColumn(ingest.PARTITION, F.lit("a")).write.partitionBy(ingest.PARTITION).parquet(ingest.staged_path(table))
    monkeypatch.setattr(ingest, "COPY_SPLIT", "1k")
    before = spark.conf.get(ingest.SPLIT_CONF)
    ingest.apply_staged(spark, table)
    assert spark.conf.get(ingest.SPLIT_CONF) == before
    copied = ingest.read_entries_table(spark, table)
    assert copied.count() == 200 and len(copied.inputFiles()) == 20


def test_refreshed_reports_cover_old_and_delivered_entries(spark, scratch_dir):
    from podium.sources.tables import SCHEMAS, Sources

    # Made-up lookups and one earlier entry.
    old = (99, "Zed", "F", 22, "Aria", "ARI", "1992 Summer", 1992, "Summer", "Port", "Rowing", "Rowing, Pairs", "Silver")
    entries = spark.createDataFrame([old], SCHEMAS["athlete_entries"])
    sources = Sources(
        entries,
        spark.createDataFrame([("ARI", "Aria", None)], SCHEMAS["noc_codes"]),
        spark.createDataFrame([("Aria ", "EAST", 10, 5, 300)], SCHEMAS["country_profiles"]),
        spark.createDataFrame([], SCHEMAS["country_aliases"]),
    )
    table = os.path.join(scratch_dir, "entries")
    ingest.write_entries_table(entries, table)
    runs = [batch.refresh_reports(spark, table, lines_frame(spark), sources, scratch_dir).collect() for _ in range(2)]
    assert runs[0] == runs[1] and [tuple(r)[:5] for r in runs[0]] == [("Aria", 1, 1, 1, 3)]
    assert sorted(os.listdir(f"{scratch_dir}/reports")) == sorted(batch.REPORT_COLUMNS)
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == 6


def test_headed_csv_by_name_with_any_line_end(spark, scratch_dir):
    from podium.sources.tables import CSV_HEADERS, SCHEMAS

    # Made-up lookup: another column order, quoted commas and breaks, NA and padding.
    rows = ['notes,extra,"NOC",region', '"a ""b"", c",1,ARI," Aria, North"', 'NA,2,BOR,"NA"', '"x\ny",3,CYR,""', ",4,DOR,Dora "]
    want = [("ARI", " Aria, North", 'a "b", c'), ("BOR", None, None), ("CYR", None, "x\ny"), ("DOR", "Dora ", None)]
    for i, end in enumerate(("\r", "\n", "\r\n")):
        path = os.path.join(scratch_dir, f"codes{i}.csv")
        with open(path, "w", newline="") as f:
            f.write(end.join(rows) + end)
        got = delimited.read_headed_csv(spark, path, CSV_HEADERS["noc_codes"], SCHEMAS["noc_codes"])
        assert sorted(map(tuple, got.collect())) == want


def test_large_headed_csv_is_read_in_parts(spark, scratch_dir):
    from podium.sources.tables import CSV_HEADERS, SCHEMAS

    # Made-up lookups with quotes, commas and padding; in one of them, values hold line breaks that look like records.
    before = spark.conf.get(ingest.SPLIT_CONF)
    spark.conf.set(ingest.SPLIT_CONF, "2k")
    try:
        for name, note in (("plain", 'a "b", c'), ("broken", 'x\n\n1,"y",z\n')):
            for end in ("\n", "\r", "\r\n"):
                path = os.path.join(scratch_dir, f"{name}{len(end)}{ord(end[0])}.csv")
                want = [(f"N{i}", f" Aria, {i}", note if i % 3 else None) for i in range(1000)]
                quoted = [f'{n},"{r}","{(t or "NA").replace(chr(34), chr(34) * 2)}"' for n, r, t in want]
                with open(path, "w", newline="") as f:
                    f.write("".join(line.replace("\n", end) + end for line in ["NOC,region,notes", *quoted]))
                args = spark, path, CSV_HEADERS["noc_codes"], SCHEMAS["noc_codes"]
                got = delimited.read_headed_csv(*args, whole_file_bytes=1000)
                assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
                assert name == "broken" or got.rdd.getNumPartitions() > 5
                assert sorted(delimited.read_headed_csv(*args).collect(), key=repr) == sorted(got.collect(), key=repr)
    finally:
        spark.conf.set(ingest.SPLIT_CONF, before)


def test_report_round_trip(spark, scratch_dir):
    report = spark.createDataFrame(
        [("Aria", 3, 2, 1, 6, 30000, 6.0e12, 1), ("Bora, North", 1, 0, 0, 1, None, None, 2)],
        "country string, gold bigint, silver bigint, bronze bigint, medals bigint, "
        "gdp_per_capita bigint, gdp_total double, position int",
    )
    parts = os.path.join(scratch_dir, "parts")
    batch.write_report_parts(report, parts)
    lines = sorted(r[0] for r in spark.read.text(parts).collect())
    assert lines == ["Aria\t3\t2\t1\t6\t30000\t6000000000000.0", "Bora, North\t1\t0\t0\t1\t\t"]
    back = batch.read_report(spark, parts, batch.MEDALS_VS_GDP)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, report.drop("position").collect()), key=repr
    )
    single = batch.write_reports({batch.MEDALS_VS_GDP: report}, os.path.join(scratch_dir, "single"))
    files = [f for f in os.listdir(single[batch.MEDALS_VS_GDP]) if not f.startswith(".")]
    assert len(files) == 1 and files[0].startswith("part-")
    numbered = batch.read_report_lines(spark, single[batch.MEDALS_VS_GDP]).orderBy("line_no").collect()
    assert [r["line"].split("\t")[0] for r in numbered] == ["Aria", "Bora, North"]


def test_chained_rewrite_differs_from_whole_value(spark):
    from podium.plans import cleaning

    # Made-up lookup rows and rules: a rule repeated, a prefix alias, a padded name.
    codes = spark.createDataFrame(
        [("TTO", "Trinidad"), ("UKR", "Ukraine"), ("GBR", "UK "), ("VGB", "UK Isles"), ("XNA", "NA"), ("NUL", None)],
        "noc string, region string",
    ).withColumn("notes", F.lit(None).cast("string"))
    aliases = spark.createDataFrame(
        [("Trinidad", "Trinidad and Tobago", 1), ("UK", "United Kingdom", 2)],
        "alias string, country string, rule_order int",
    )
    whole = dict(cleaning.clean_codes(codes, aliases).collect())
    assert whole == {
        "TTO": "Trinidad and Tobago",
        "UKR": "Ukraine",
        "GBR": "United Kingdom",
        "VGB": "UK Isles",
        "XNA": None,
        "NUL": None,
    }
    again = cleaning.clean_codes(
        cleaning.clean_codes(codes, aliases).withColumnRenamed("country", "region").withColumn("notes", F.lit(None)),
        aliases,
    )
    assert dict(again.collect()) == whole
    repeated = aliases.unionByName(
        spark.createDataFrame([("Trinidad", "Trinidad and Tobago", 3)], "alias string, country string, rule_order int")
    )
    chained = dict(cleaning.clean_codes_chained(codes, repeated).collect())
    assert chained["TTO"] == "Trinidad and Tobago and Tobago"
    assert chained["UKR"] == "Ukraine"
    assert chained["VGB"] == "United Kingdom Isles"
    assert chained["XNA"] == "NA" and chained["NUL"] is None


def test_column_helpers(spark):
    from podium.functions import text

    # Made-up labels for the recoding helpers.
    df = spark.createDataFrame([("Gold",), ("DidNotWinMedals",), (None,), ("F",)], "v string")
    got = df.select(
        text.recode_by_pattern("v", {"^(Gold|Silver|Bronze)$": "won", "^Did": "lost"}).alias("p"),
        text.predicate_to_int(F.col("v") == "F").alias("i"),
        text.fill_missing("v", "none").alias("f"),
        text.recode("v", {"F": "female"}, keep_others=False).alias("r"),
        text.indicator("v", {"F": 1}).alias("x"),
    ).collect()
    assert [r["p"] for r in got] == ["won", "lost", None, "F"]
    assert [r["i"] for r in got] == [0, 0, None, 1]
    assert [r["f"] for r in got] == ["Gold", "DidNotWinMedals", "none", "F"]
    assert [r["r"] for r in got] == [None, None, None, "female"]
    assert [r["x"] for r in got] == [None, None, None, 1]
    padded = spark.createDataFrame([("\t name  ",)], "v string")
    row = padded.select(text.strip_whitespace("v").alias("s"), text.trim_spaces("v").alias("t")).collect()[0]
    assert row["s"] == "name" and row["t"] == "\t name  "


def _python_ingest(path):
    """Validation written directly with Python's csv module, for comparison."""
    import csv

    import pyarrow.parquet as pq

    table = pq.read_table(path).to_pylist()
    valid, bad, strings = {}, {}, {}
    for row in table:
        fields = next(csv.reader([row["line"]], doublequote=True))
        if fields and fields[0] == "ID":
            continue
        padded = (fields + [None] * 13)[:13]
        strings[row["line_id"]] = [None if f == "" else f for f in padded]
        ok = (
            len(fields) == 13
            and fields[0].lstrip("-").isdigit()
            and len(fields[7]) == 4
            and fields[7].isdigit()
            and (fields[3] == "NA" or fields[3].isdigit())
            and fields[2] in ("F", "M")
            and fields[12] in ("Gold", "Silver", "Bronze", "NA")
        )
        if ok:
            valid[row["line_id"]] = fields
        else:
            bad[row["line_id"]] = row["line"]
    return valid, bad, strings


def test_ingest_matches_python_csv(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    path = os.path.join(folder, "entry_lines.parquet")
    valid, bad, strings = _python_ingest(path)
    from podium.sources.tables import read_table

    lines = read_table(spark, folder, "entry_lines")
    got_valid, got_bad = ingest.ingest(lines)
    rows = {r["line_id"]: r for r in got_valid.collect()}
    assert set(rows) == set(valid)
    assert {r["line_id"] for r in got_bad.collect()} == set(bad)
    for line_id, fields in valid.items():
        r = rows[line_id]
        assert r["athlete_id"] == int(fields[0])
        assert r["name"] == fields[1]
        assert r["age"] == (None if fields[3] == "NA" else int(fields[3]))
        assert r["event"] == fields[11]
        assert r["medal"] == (None if fields[12] == "NA" else fields[12])
    scanned = {r["line_id"]: list(r)[1:] for r in delimited.scan_strings(lines).collect()}
    assert scanned == strings


def test_batch_job_writes_three_sorted_reports(spark, data_dir, scratch_dir):
    from podium.sources.tables import read_sources

    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch_dir, "reports")
    returned = batch.country_medal_reports(spark, read_sources(spark, folder), out)
    for _ in range(2):
        reports = batch.build_reports(read_sources(spark, folder))
        batch.write_reports(reports, out)
    for name, report in reports.items():
        target = os.path.join(out, name)
        files = [f for f in os.listdir(target) if not f.startswith(".")]
        assert len(files) == 1
        with open(os.path.join(target, files[0]), encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        ordered = report.orderBy("position").collect()
        assert len(lines) == len(ordered)
        assert [line.split("\t")[0] for line in lines] == [r["country"] for r in ordered]
        assert all(line.count("\t") == len(batch.REPORT_COLUMNS[name]) - 1 for line in lines)
    assert returned.count() == reports[batch.MEDALS_VS_GDP].count()


def test_entries_table_keeps_empty_and_numeric_games(spark, scratch_dir):
    from podium.plans import ingest
    from podium.sources.tables import ATHLETE_ENTRIES_SCHEMA

    # Made-up entries whose games would change in a partition folder's name.
    row = (1, "A", "F", 20, "T", "AAA", "", 1988, "Summer", "C", "S", "E", "NA")
    rows = [row, (*row[:6], "0012", *row[7:]), (*row[:6], None, *row[7:])]
    ingest.write_entries_table(spark.createDataFrame(rows, ATHLETE_ENTRIES_SCHEMA), f"{scratch_dir}/entries")
    back = ingest.read_entries_table(spark, f"{scratch_dir}/entries").collect()
    assert {r["games"] for r in back} == {"", "0012", None}
