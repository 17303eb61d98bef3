"""Raw file readers on made-up files: encodings, quoting, layouts and broken input."""

from __future__ import annotations

import datetime as dt
import gzip

from pyspark.sql import functions as F

from crease.operators.players import player_stats
from crease.plans.loading import clean_deliveries, validate_deliveries
from crease.sources import delivery_files, json_docs, leaderboard_files, match_files
from crease.sources.csv_text import csv_fields
from crease.sources.json_docs import ingest_match_json, ingest_team_json
from crease.sources.tables import read_table

HEADER = "match_id,date,city,venue,team1,team2,toss_winner,toss_decision,result,winner," \
         "win_by_runs,win_by_wickets,player_of_match,umpire1,umpire2"
T0 = dt.datetime(2024, 1, 1)


def files_df(spark, files):
    return spark.createDataFrame([(p, bytearray(b), T0) for p, b in files],
                                 "file_path string, content binary, modified_at timestamp")


def test_encodings_quotes_and_layouts(spark):
    utf8 = (HEADER + "\n"
            '1,2017-04-05,Málaga,"Oval, ""North"" End",A,B,A,bat,normal,A,5,0,P,U1,U2\n'
            "2,NA,N/A,V,A,B,B,field,no result,,0,0,null,U1,nan\n"
            "3,05/04/2017,X,V,A,B\n").encode("utf-8")
    latin = ("Date,match_id,city,team1,team2,winner\r\n"
             "04/25/2017,10,Málaga,C,D,C\r\n").encode("latin-1")
    bom = b"\xef\xbb\xbf" + (HEADER + "\n20,2017-05-01,Y,V,E,F,E,bat,normal,E,1,0,Q,U1,U2\n").encode()
    no_date = b"match_id,city\n30,Z\n"
    df = files_df(spark, [("a.csv", utf8), ("b.csv", latin), ("c.csv", bom), ("d.csv", no_date)])
    loaded = match_files.load_match_files(df)
    rows = {r.match_id: r for r in loaded.matches.collect()}
    assert set(rows) == {1, 2, 10, 20}
    assert rows[1].city == "Málaga" and rows[1].venue == 'Oval, "North" End'
    assert rows[1].line_no == 2 and rows[1].encoding == "utf-8"
    assert rows[2].city is None and rows[2].winner is None and rows[2].umpire2 is None
    assert rows[2].match_date is None and rows[2].season == "IPL-UnknownDate"
    assert rows[10].city == "Málaga" and rows[10].encoding == "latin-1"
    assert rows[10].match_date == dt.date(2017, 4, 25) and rows[10].venue is None
    assert rows[20].match_date == dt.date(2017, 5, 1)
    bad = loaded.bad_lines.collect()
    assert [(r.file_path, r.line_no) for r in bad] == [("a.csv", 4)]
    assert [r.file_path for r in loaded.rejected_files.collect()] == ["d.csv"]

    report = {r.file_path: r for r in match_files.file_encoding_report(df).collect()}
    assert (report["a.csv"].encoding, report["a.csv"].data_lines, report["a.csv"].short_lines) == ("utf-8", 3, 1)
    assert (report["b.csv"].encoding, report["b.csv"].crlf, report["b.csv"].date_column) == ("latin-1", True, True)
    assert report["c.csv"].bom is True and report["d.csv"].date_column is False


def test_header_only_file(spark):
    df = files_df(spark, [("e.csv", (HEADER + "\n").encode())])
    assert match_files.load_match_files(df).matches.count() == 0


def test_match_json(spark):
    good = ('{"meta": {"match_id": 7, "revision": 2}, "info": {"city": "Zürimont", "venue": "V", '
            '"dates": ["2016-04-09", "2016-04-10"], "teams": ["A", "B"], '
            '"toss": {"winner": "A", "decision": "bat"}, "outcome": {"winner": "A", "by": {"runs": 12}}, '
            '"player_of_match": ["P", "Q"], "officials": {"umpires": ["U1", "U2"]}, "season": "2015/16"}}')
    sparse = '{"meta": {"match_id": 8}, "info": {"season": 2017, "outcome": {"result": "no result"}}}'
    truncated = good[:60]
    docs = spark.createDataFrame([("g.json", good), ("s.json", sparse), ("t.json", truncated)],
                                 "file_path string, body string")
    parsed = json_docs.ingest_match_json(docs)
    rows = {r.file_path: r for r in parsed.rows.collect()}
    g = rows["g.json"]
    assert (g.match_id, g.revision, g.match_date, g.season_label) == (7, 2, dt.date(2016, 4, 9), "2015/16")
    assert (g.team1, g.team2, g.win_by_runs, g.win_by_wickets) == ("A", "B", 12, None)
    assert (g.player_of_match, g.award_count, g.umpire2) == ("P", 2, "U2")
    s = rows["s.json"]
    assert (s.season_label, s.result, s.award_count, s.city, s.team1) == ("2017", "no result", 0, None, None)
    assert [r.file_path for r in parsed.quarantine.collect()] == ["t.json"]


def test_team_json(spark):
    body = ('{"version": "2024", "teams": [{"name": "A", "logo": "a.png", "home": {"city": "X"}, '
            '"former_names": ["Old A"]}, {"name": "B", "home": {"city": "Y"}}]}')
    docs = spark.createDataFrame([("t.json", body), ("bad.json", "{")], "file_path string, body string")
    rows = json_docs.ingest_team_json(docs).rows.orderBy("position").collect()
    assert [(r.position, r.team_name, r.logo_filename, r.home_city, r.former_names) for r in rows] == [
        (1, "A", "a.png", "X", ["Old A"]), (2, "B", None, "Y", [])]


def test_leaderboards_align_by_name(spark):
    y1 = "POS,Player,Runs\n1,A,100\n2,\"B, Jr\",90\n".encode()
    y2 = "Player,POS,Runs\nC,1,-\n\n".encode()
    files = spark.createDataFrame(
        [("Most Runs/Most Runs - 2008.csv", bytearray(y1)), ("Most Runs/Most Runs - 2009.csv", bytearray(y2)),
         ("other/file.csv", bytearray(y1))], "file_path string, content binary")
    cells = {(r.year, r.row_no, r.column): r.value
             for r in leaderboard_files.read_leaderboard_files(files).collect()}
    assert cells[(2008, 2, "Player")] == "B, Jr"
    assert cells[(2009, 1, "Player")] == "C" and cells[(2009, 1, "Runs")] == "-"
    assert len(cells) == 9
    cat = leaderboard_files.leaderboard_catalog(files).collect()
    assert len(cat) == 165 and [r.position for r in cat] == list(range(1, 166))
    avail = {(r.stat, r.year) for r in cat if r.available}
    assert avail == {("Most Runs", 2008), ("Most Runs", 2009)}


def test_files_on_storage(spark, tmp_path):
    # Made-up files written for the test: one match file, one team file, one leaderboard.
    (tmp_path / "landing" / "2017").mkdir(parents=True)
    (tmp_path / "landing" / "2017" / "b 1+x.csv").write_bytes(
        ("match_id,Date,team1,team2,winner\n1,05/04/2017,A,B,A\n").encode("latin-1"))
    loaded = match_files.read_match_files_from(spark, str(tmp_path / "landing")).matches.collect()
    assert [(r.file_path, r.match_id, r.match_date) for r in loaded] == [
        ("2017/b 1+x.csv", 1, dt.date(2017, 4, 5))]
    (tmp_path / "teams.csv").write_text("team_name,logo_filename\nMUMBAI INDIANS,mi.png\nMumbai Indians,old.png\n")
    teams = match_files.read_team_metadata(spark, str(tmp_path / "teams.csv")).orderBy("row_order").collect()
    assert [(r.row_order, r.team_name, r.logo_filename) for r in teams] == [
        (1, "MUMBAI INDIANS", "mi.png"), (2, "Mumbai Indians", "old.png")]
    assert match_files.read_team_metadata(spark, str(tmp_path / "absent.csv")).count() == 0
    (tmp_path / "boards" / "Most Runs").mkdir(parents=True)
    (tmp_path / "boards" / "Most Runs" / "Most Runs - 2010.csv").write_text("POS,Player\n1,A\n")
    cells = leaderboard_files.read_published_leaderboards(spark, str(tmp_path / "boards")).collect()
    assert {(r.stat, r.year, r.row_no, r.column, r.value) for r in cells} == {
        ("Most Runs", 2010, 1, "POS", "1"), ("Most Runs", 2010, 1, "Player", "A")}


def test_csv_fields_of_any_position_and_length(spark):
    long = "x" * 300_000
    lines = [",2017-04-06,C,D", "A,,C", "A,B,", '"a,b","say ""hi""",c', f'"{long}",,z', ""]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(csv_fields(F.col("line"))).collect()]
    assert got == [["", "2017-04-06", "C", "D"], ["A", "", "C"], ["A", "B", ""], ["a,b", 'say "hi"', "c"],
                   [long, "", "z"], [""]]


def test_json_validity_is_apart_from_types(spark):
    bodies = ['{"meta": {"match_id": "5"}}', '{"info": {"outcome": {"by": {"runs": 14.0}}}}',
              '{"info": {"player_of_match": "A"}}', "{'meta': 1}", '{"meta": {}} x', "[1]", "", '{}, {}', '{"a": ']
    docs = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "file_path string, body string")
    parsed = ingest_match_json(docs)
    rows = {r.file_path: r for r in parsed.rows.collect()}
    assert set(rows) == {"0", "1", "2"}
    assert (rows["0"].match_id, rows["1"].win_by_runs, rows["2"].player_of_match, rows["2"].award_count) == (5, 14, None, 0)
    assert {r.file_path for r in parsed.quarantine.collect()} == set("345678")
    teams = spark.createDataFrame([("t", '{"teams": [{"name": "N", "home": "X"}]}')], "file_path string, body string")
    assert [(r.team_name, r.home_city) for r in ingest_team_json(teams).rows.collect()] == [("N", None)]


def test_delivery_files_of_mixed_layouts(spark, tmp_path):
    """All deliveries and comments are made up for the test."""
    header = "innings,match_id,over_no,ball_no,batsman,bowler,runs_off_bat,wide_runs,noball_runs,bye_runs," \
             "legbye_runs,total_runs,player_dismissed,dismissal_kind"
    (tmp_path / "balls.csv").write_text(
        header + '\n1,7,0,1,"Ash, A",Bo,4,0,0,0,0,4,,\n1,7,0,2,"Ash, A",Bo,0,1,0,0,0,1,,\n'
        '1,7,0,3,"Ash, A",Bo,0,0,0,0,0,0,"Ash, A",caught\n1,7,0,4,short\n')
    (tmp_path / "late").mkdir()
    (tmp_path / "late" / "latin.csv").write_bytes(
        "commentary,match_id,batsman,recorded_at\r\n"
        '"Four!\r\n""Señor"" says, so.",8, Peña ,2024-05-01T10:00:00.123456Z\r\nNA,8,nan,\r\n'.encode("latin-1"))
    (tmp_path / "marked.csv").write_bytes(b"\xef\xbb\xbf" + "match_id,batsman\n9,Žan\n".encode())
    (tmp_path / "empty.csv").write_bytes(b"")
    loaded = delivery_files.read_delivery_files(spark, str(tmp_path))
    assert [(r.file_path.rpartition("/")[2], r.record, r.expected) for r in loaded.bad_records.collect()] == [
        ("balls.csv", "1,7,0,4,short", 14)]
    got = {r.player: r for r in player_stats(loaded.deliveries.where("match_id = 7")).collect()}
    assert (got["Ash, A"].total_runs, got["Ash, A"].balls_faced, got["Ash, A"].strike_rate) == (4, 2, 200.0)
    assert (got["Bo"].total_wickets, got["Bo"].runs_conceded) == (1, 5)
    rest = loaded.deliveries.where("match_id > 7").orderBy("match_id", F.desc("batsman"))
    assert [tuple(r) for r in rest.select("match_id", "batsman", "commentary", F.unix_micros("recorded_at")).collect()] == [
        (8, " Peña ", 'Four!\r\n"Señor" says, so.', 1714557600123456), (8, None, None, None), (9, "Žan", None, None)]


def test_compressed_delivery_files_are_read(spark, tmp_path):
    """All deliveries and comments are made up for the test."""
    content = 'match_id,batsman,commentary\r\n1,Peña,"Out,\r\nat last"\r\n2,short\r\n'.encode("latin-1")
    (tmp_path / "balls.csv.gz").write_bytes(gzip.compress(content))
    loaded = delivery_files.read_delivery_files(spark, str(tmp_path))
    assert [tuple(r) for r in loaded.deliveries.select("match_id", "batsman", "commentary").collect()] == [
        (1, "Peña", "Out,\r\nat last")]
    assert [r.record for r in loaded.bad_records.collect()] == ["2,short"]


def test_file_layouts_are_found_without_sorting_lines(spark, tmp_path):
    """All deliveries are made up for the test."""
    (tmp_path / "utf8.csv").write_text("match_id,batsman\n1,Peña\n\n2,A\n", encoding="utf-8")
    (tmp_path / "latin.csv").write_bytes("match_id,batsman\r\n1,A\r\n2,Peña\r\n".encode("latin-1"))
    (tmp_path / "header.csv").write_text("batsman,match_id")
    (tmp_path / "empty.csv").write_bytes(b"")
    layouts = delivery_files.file_layouts(spark, str(tmp_path))
    assert "Sort" not in layouts._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.encoding, r.crlf, r.names, [path.rpartition("/")[2] for path in r.files]) for r in layouts.collect()) == [
        ("ISO-8859-1", True, ["match_id", "batsman"], ["latin.csv"]), ("UTF-8", False, ["batsman", "match_id"], ["header.csv"]),
        ("UTF-8", False, ["match_id", "batsman"], ["utf8.csv"])]


def test_json_bodies_are_judged_alone(spark):
    bodies = ['{"meta": {"match_id": 1}}', '{"meta": {"match_id": 2}}] junk', '{"meta": {"match_id": 3}}],[1',
              '{"meta": {"match_id": 4}}, "x": 1', '{"meta": {"match_id": 4, "match_id": 5}}', '[{"meta": 1}]', "", None]
    docs = spark.createDataFrame([(str(i), body) for i, body in enumerate(bodies)], "file_path string, body string")
    parsed = ingest_match_json(docs)
    assert sorted(row.match_id for row in parsed.rows.collect()) == [1, 5]
    assert sorted(row.file_path for row in parsed.quarantine.collect()) == ["1", "2", "3", "5", "6", "7"]


def test_one_published_leaderboard(spark, tmp_path):
    folder = tmp_path / "Most Runs"
    folder.mkdir()
    for year in (2010, 2011):
        (folder / f"Most Runs - {year}.csv").write_text(f"POS,Player\n1,P{year}\n")
    read = lambda year: leaderboard_files.read_published_leaderboard(spark, str(tmp_path), "Most Runs", year)
    assert [tuple(r) for r in read(2011).orderBy("column").collect()] == [
        ("Most Runs", 2011, 1, "POS", "1"), ("Most Runs", 2011, 1, "Player", "P2011")]
    assert read(2012).count() == 0


def test_feed_without_a_clean_row_has_an_empty_clean_table(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "deliveries").limit(5).withColumn("innings", F.lit(3))
    rows.write.parquet(str(tmp_path / "deliveries.parquet"))
    quarantine = validate_deliveries(spark, str(tmp_path))
    folder = quarantine.inputFiles()[0].rsplit("/", 2)[0]
    assert (quarantine.count(), clean_deliveries(spark, folder).count()) == (5, 0)
