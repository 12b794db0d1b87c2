"""Jobs over the stored tables, checked against brute-force Python versions."""

import html
import json
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import duckdb
import pytest

from closingbell.plans import audit, companies, equity, loads, refresh

from rowcheck import assert_same_rows, data_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


def table(scale, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{data_dir(scale)}/{name}.parquet')").fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_load_rerun_appends_nothing(spark, scale, workspace):
    first = loads.equity_incremental_load(spark, data_dir(scale), workspace=workspace).collect()
    again = loads.equity_incremental_load(spark, data_dir(scale), workspace=workspace).collect()
    assert len(first) > 0 and again == []
    keys = Counter((r.ticker, r.date) for r in first)
    assert max(keys.values()) == 1
    stored = {(r[13], r[0]) for r in table(scale, "equity_bars")}
    assert not any(k in stored for k in keys)
    crypto_first = loads.crypto_incremental_load(spark, data_dir(scale), workspace=workspace).collect()
    assert loads.crypto_incremental_load(spark, data_dir(scale), workspace=workspace).collect() == []
    assert len(crypto_first) > 0


@pytest.mark.parametrize("scale", SCALES)
def test_best_worst_matches_sorting_all_candidates(spark, scale):
    src = data_dir(scale)
    stock = equity.equity_returns_job(spark, src).collect()
    for horizon in ("oneday", "fiveday", "twentyday"):
        col = f"{horizon}_percent_change"
        cands = [r for r in stock if r.date == date(2023, 1, 13) and r[col] is not None]
        key = lambda r: (r.ticker or "", r.Symbol or "")
        worst = sorted(cands, key=lambda r: (r[col],) + key(r))[:5]
        best = sorted(cands, key=lambda r: (-r[col],) + key(r))[:5]
        got = getattr(equity, f"best_worst_{horizon}")(spark, src).collect()
        assert_same_rows([tuple(r) for r in got], [tuple(r) for r in worst + best])


@pytest.mark.parametrize("scale", SCALES)
def test_best_worst_history_matches_daily_reports(spark, scale):
    src = data_dir(scale)
    stock = equity.equity_returns_job(spark, src).collect()
    expected = []
    by_day = defaultdict(list)
    for r in stock:
        by_day[r.date].append(r)
    for horizon in ("oneday", "fiveday", "twentyday"):
        col = f"{horizon}_percent_change"
        for d, rows in by_day.items():
            cands = [r for r in rows if r[col] is not None]
            for side, sign in (("worst", 1), ("best", -1)):
                ranked = sorted(cands, key=lambda r: (sign * r[col], r.ticker or "", r.Symbol or ""))[:5]
                expected += [(horizon, d, side, i + 1, r.ticker, r.Symbol, r[col]) for i, r in enumerate(ranked)]
    got = equity.best_worst_history_job(spark, src).collect()
    assert_same_rows([tuple(r) for r in got], expected)


def _rank_ok(values, v, q):
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("scale", SCALES)
def test_return_quantiles_rank_error(spark, scale):
    stock = equity.equity_returns_job(spark, data_dir(scale)).collect()
    per_day = defaultdict(list)
    for r in stock:
        if r.oneday_percent_change is not None:
            per_day[r.date].append(r.oneday_percent_change)
    got = equity.return_quantiles_job(spark, data_dir(scale)).collect()
    assert {r.date for r in got} == set(per_day)
    for r in got:
        assert r.n == len(per_day[r.date])
        for q, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            assert _rank_ok(per_day[r.date], v, q)


def _py_cells(row_html):
    cells = re.findall(r"(?is)<td\b[^>]*>(.*?)</td>", row_html)
    out = []
    for c in cells:
        c = re.sub(r"(?is)<sup\b.*?</sup>", "", c)
        c = re.sub(r"<[^>]*>", "", c)
        out.append(" ".join(html.unescape(c).split()))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_extract_html_table_matches_python(spark, scale):
    expected = []
    for page_id, _, _, _, page in table(scale, "listing_pages"):
        m = re.search(r"(?is)<table\b.*?</table>", page)
        if not m:
            continue
        rows = [r for r in re.findall(r"(?is)<tr\b.*?</tr>", m.group(0)) if re.search(r"(?i)<td\b", r)]
        expected += [(page_id, i + 1, _py_cells(r)) for i, r in enumerate(rows)]
    got = [(r.page_id, r.row_no, list(r.cells)) for r in companies.extract_html_table_job(spark, data_dir(scale)).collect()]
    assert sorted(got) == sorted(expected)


def _py_number(s):
    return float(s) if s is not None and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", s) else None


@pytest.mark.parametrize("scale", SCALES)
def test_scan_equity_csv_matches_python(spark, scale):
    expected = []
    for oid, name, _, _, body in table(scale, "landing_objects"):
        m = re.fullmatch(r"(.+) (Three Year Daily Price History|Updated Data as of \d{4}-\d{2}-\d{2})", name)
        if not m or m.group(1) == "BTC":
            continue
        lines = body.split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        for no, line in enumerate(lines[1:], start=1):
            c = line.split(",")[1:] + [None] * 14
            d = re.match(r"(\d{4}-\d{2}-\d{2})", c[0] or "")
            try:
                dv = date.fromisoformat(d.group(1)) if d else None
            except ValueError:
                dv = None
            ints = [int(c[i]) if c[i] and re.fullmatch(r"[+-]?\d+", c[i]) else None for i in (5, 10)]
            nums = [_py_number(c[i]) for i in (1, 2, 3, 4, 6, 7, 8, 9, 11, 12)]
            expected.append((oid, no, dv, *nums[:4], ints[0], *nums[4:8], ints[1], *nums[8:], c[13] or None))
    got = loads.scan_equity_csv(spark, data_dir(scale)).collect()
    assert_same_rows([tuple(r) for r in got], expected)


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_equity_payload_matches_python(spark, scale):
    fields = ["close", "high", "low", "open", "volume", "adjClose", "adjHigh", "adjLow", "adjOpen", "adjVolume",
              "divCash", "splitFactor"]
    seen, expected = set(), []
    for rid, ticker, _, _, _, status, body in table(scale, "price_responses"):
        if rid in seen or status != 200 or ticker == "btcusd" or not body.lstrip().startswith("["):
            continue
        seen.add(rid)
        for rec in json.loads(body):
            d = date.fromisoformat(rec["date"][:10]) if rec.get("date") else None
            vals = [rec.get(f) for f in fields]
            vals = [None if v is None else (int(v) if f in ("volume", "adjVolume") else float(v)) for f, v in zip(fields, vals)]
            expected.append((rid, ticker, d, *vals))
    got = loads.flatten_equity_payload(spark, data_dir(scale)).collect()
    assert_same_rows([tuple(r) for r in got], expected)


@pytest.mark.parametrize("scale", SCALES)
def test_land_equity_payloads_round_trip(spark, scale, workspace):
    flat = loads.flatten_equity_payload(spark, data_dir(scale)).drop("response_id").collect()
    landed = loads.land_equity_payloads(spark, data_dir(scale), workspace=workspace).drop("batch").collect()
    assert_same_rows([tuple(r) for r in landed], [tuple(r) for r in flat])


@pytest.mark.parametrize("scale", SCALES)
def test_daily_refresh_runs_and_reports(spark, scale, workspace):
    steps = {(r.step, r.table_name): r.rows for r in refresh.daily_refresh(spark, data_dir(scale), workspace=workspace).collect()}
    assert steps[("load landing", "equity_bars")] > 0 and steps[("load responses", "equity_bars")] > 0
    assert 0 < steps[("report", "stock_best_worst_oneday")] <= 10
    assert steps[("rebuild", "stock_data")] > 0
    assert ("report", "stock_best_worst_oneday") in steps and ("check", "quality_report") in steps


@pytest.mark.parametrize("scale", SCALES)
def test_equity_returns_matches_python(spark, scale):
    src = data_dir(scale)
    comp = [tuple(r) for r in companies.company_dimension_build(spark, src).collect()]
    best = {}
    for r in table(scale, "equity_bars"):
        key = (r[13], r[0])
        order = (r[6],) + tuple(r[i] for i in (0, 1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12))
        rank = tuple((v is not None, v) for v in order)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    by_ticker = defaultdict(list)
    for (t, d), (_, r) in best.items():
        by_ticker[t].append(r)

    def pct(p, q):
        if p is None or q is None or q == 0:
            return None
        return round(((p - q) / q) * 100, 2)

    expected = []
    for t, rows in by_ticker.items():
        rows.sort(key=lambda r: r[0])
        for i, r in enumerate(rows):
            rets = [pct(r[6], rows[i - n][6]) if i >= n else None for n in (1, 5, 20)]
            matches = [c for c in comp if c[0] is not None and c[0].replace(".", "-") == t] or [(None,) * 9]
            expected += [tuple(r) + c + tuple(rets) for c in matches]
    got = [tuple(r) for r in equity.equity_returns_job(spark, src).collect()]
    assert_same_rows(got, expected, 0.0100001)


@pytest.mark.parametrize("scale", SCALES)
def test_benchmark_relative_returns_matches_python(spark, scale):
    src = data_dir(scale)
    stock = equity.equity_returns_job(spark, src).collect()
    per_key = {}
    for r in stock:
        per_key[(r.ticker, r.date)] = r
    bench = {}
    for (t, d), r in per_key.items():
        if t == "SPY":
            for h in ("oneday", "fiveday", "twentyday"):
                bench[(d, h)] = r[f"{h}_percent_change"]
    expected = []
    for (t, d), r in per_key.items():
        for h in ("oneday", "fiveday", "twentyday"):
            v = r[f"{h}_percent_change"]
            if v is None:
                continue
            b = bench.get((d, h))
            expected.append((t, d, h, v, b, None if b is None else round(v - b, 2)))
    got = [tuple(r) for r in equity.benchmark_relative_returns_job(spark, src).collect()]
    assert_same_rows(got, expected, 0.0100001)


def test_daily_refresh_stops_before_reports_when_a_load_fails(spark, workspace):
    import os
    import shutil

    from closingbell.plans.refresh import LoadFailed

    source = os.path.join(workspace, "source")
    os.makedirs(source)
    for name in ("equity_bars", "crypto_bars", "listing_pages", "cik_corrections"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), source)
    # A made-up broken landing file: not Parquet at all.
    with open(os.path.join(source, "landing_objects.parquet"), "wb") as f:
        f.write(b"not a parquet file")
    out = os.path.join(workspace, "out")
    with pytest.raises(LoadFailed):
        refresh.daily_refresh(spark, source, workspace=out).collect()
    written = os.listdir(out) if os.path.isdir(out) else []
    assert not any(name.startswith("stock_") or name == "BTC" for name in written)


# ---------------------------------------------------------------- keyed loads, in plain Python

EQ_FIELDS = ["date", "close", "high", "low", "open", "volume", "adjClose", "adjHigh", "adjLow", "adjOpen",
             "adjVolume", "divCash", "splitFactor"]
CR_FIELDS = ["date", "open", "high", "low", "close", "volume", "volumeNotional", "tradesDone"]
EQ_LONGS = {"volume", "adjVolume"}
NAME = re.compile(r"(.+) (?:Three Year Daily Price History|Updated Data as of (\d{4}-\d{2}-\d{2}))")


def _py_date(s):
    m = re.match(r"(\d{4}-\d{2}-\d{2})", s or "")
    if not m:
        return None
    try:
        return date.fromisoformat(m.group(1))
    except ValueError:
        return None


def _py_cell(field, s, crypto):
    if field == "date":
        return _py_date(s)
    if s is None:
        return None
    if crypto and field == "tradesDone":
        v = _py_number(s)
        return None if v is None else int(v)
    if not crypto and field in EQ_LONGS:
        return int(s) if re.fullmatch(r"[+-]?\d+", s) else None
    return _py_number(s)


def landing_lines(scale, crypto):
    """(ticker, batch or None, uploaded_at, line_no, values) for every price landing line."""
    fields = CR_FIELDS if crypto else EQ_FIELDS
    out = []
    for oid, name, uploaded, _, body in table(scale, "landing_objects"):
        m = NAME.fullmatch(name)
        if not m or (m.group(1) == "BTC") != crypto:
            continue
        batch = date.fromisoformat(m.group(2)) if m.group(2) else None
        lines = body.split("\n")
        if lines[-1] == "":
            lines = lines[:-1]
        for no, line in enumerate(lines[1:], start=1):
            cells = line.split(",")[1:] + [None] * len(fields)
            vals = {f: _py_cell(f, cells[i], crypto) for i, f in enumerate(fields)}
            out.append((m.group(1), batch, uploaded, no, vals))
    return out


def _row(ticker, vals, crypto):
    fields = CR_FIELDS if crypto else EQ_FIELDS
    return tuple(vals[f] for f in fields) + (ticker,)


@pytest.mark.parametrize("crypto", [False, True])
@pytest.mark.parametrize("scale", SCALES)
def test_incremental_load_matches_python(spark, scale, crypto, workspace):
    stored = table(scale, "crypto_bars" if crypto else "equity_bars")
    marks = {}
    for r in stored:
        t, d = r[-1], r[0]
        if d is not None and (t not in marks or d > marks[t]):
            marks[t] = d
    best = {}
    for t, batch, up, no, vals in landing_lines(scale, crypto):
        d = vals["date"]
        if batch is None or d is None or d > date(2023, 1, 31) or (t in marks and d <= marks[t]):
            continue
        prio = (batch, up, no)
        if (t, d) not in best or prio > best[(t, d)][0]:
            best[(t, d)] = (prio, vals)
    expected = [_row(t, v, crypto) for (t, _), (_, v) in best.items()]
    job = loads.crypto_incremental_load if crypto else loads.equity_incremental_load
    assert_same_rows([tuple(r) for r in job(spark, data_dir(scale), workspace=workspace).collect()], expected)


@pytest.mark.parametrize("crypto", [False, True])
@pytest.mark.parametrize("scale", SCALES)
def test_history_backfill_matches_python(spark, scale, crypto, workspace):
    stored = {(r[-1], r[0]) for r in table(scale, "crypto_bars" if crypto else "equity_bars")}
    universe = None if crypto else {r.ticker for r in companies.ticker_universe_job(spark, data_dir(scale)).collect()}
    best = {}
    for t, batch, up, no, vals in landing_lines(scale, crypto):
        d = vals["date"]
        if batch is not None or d is None or not (date(2019, 12, 31) <= d <= date(2022, 12, 31)):
            continue
        if (universe is not None and t not in universe) or (t, d) in stored:
            continue
        if (t, d) not in best or (up, no) > best[(t, d)][0]:
            best[(t, d)] = ((up, no), vals)
    expected = [_row(t, v, crypto) for (t, _), (_, v) in best.items()]
    job = loads.crypto_history_backfill if crypto else loads.equity_history_backfill
    assert_same_rows([tuple(r) for r in job(spark, data_dir(scale), workspace=workspace).collect()], expected)


@pytest.mark.parametrize("scale", SCALES)
def test_rebuild_price_table_matches_python(spark, scale, workspace):
    as_of = date(2023, 1, 31)
    first = {}

    def offer(key, prio, row):
        if key[0] is None or key[1] is None or key[1] > as_of:
            return
        if key not in first or prio > first[key][0]:
            first[key] = (prio, row)

    def rank(r):
        order = (r[6],) + tuple(r[i] for i in (0, 1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12))
        return tuple((v is not None, v) for v in order)

    for r in table(scale, "equity_bars"):
        offer((r[13], r[0]), (3,) + rank(r), tuple(r))
    for t, batch, up, no, vals in landing_lines(scale, False):
        prio = (2, batch is not None, batch or date.min, up, no)
        offer((t, vals["date"]), prio, _row(t, vals, False))
    seen = set()
    for rid, ticker, _, _, requested, status, body in table(scale, "price_responses"):
        if rid in seen or status != 200 or ticker == "btcusd" or not body.lstrip().startswith("["):
            continue
        seen.add(rid)
        for rec in json.loads(body):
            vals = {f: (_py_date(rec.get(f)) if f == "date" else
                        None if rec.get(f) is None else
                        int(rec[f]) if f in EQ_LONGS else float(rec[f])) for f in EQ_FIELDS}
            offer((ticker, vals["date"]), (1, requested, rid), _row(ticker, vals, False))
    expected = [row for _, row in first.values()]
    got = loads.rebuild_price_table(spark, data_dir(scale), workspace=workspace).collect()
    assert_same_rows([tuple(r) for r in got], expected)


# ---------------------------------------------------------------- pages, in plain Python


def py_table_rows(page):
    m = re.search(r"(?is)<table\b.*?</table>", page)
    if not m:
        return None
    rows = [r for r in re.findall(r"(?is)<tr\b.*?</tr>", m.group(0)) if re.search(r"(?i)<td\b", r)]
    return [_py_cells(r) for r in rows]


def py_good_pages(scale):
    return [p for p in table(scale, "listing_pages") if p[3] == 200 and py_table_rows(p[4]) is not None]


def py_newest_pages(scale):
    newest = {}
    for p in py_good_pages(scale):
        if p[1] not in newest or (p[2], p[0]) > (newest[p[1]][2], newest[p[1]][0]):
            newest[p[1]] = p
    return list(newest.values())


def py_page_companies(scale):
    out = []
    for p in py_newest_pages(scale):
        for cells in py_table_rows(p[4]):
            c = (cells + [None] * 9)[:9]
            text = [None if v in (None, "") else v for v in c]
            added = _py_date(c[6])
            cik = int(c[7]) if c[7] and re.fullmatch(r"\d+", c[7]) else None
            out.append(text[:6] + [added, cik, text[8]])
    return out


def py_corrections(scale):
    best = {}
    for symbol, cik, recorded, _ in table(scale, "cik_corrections"):
        key = symbol.strip().upper()
        if key not in best or (recorded, cik) > best[key]:
            best[key] = (recorded, cik)
    return best


@pytest.mark.parametrize("scale", SCALES)
def test_company_dimension_matches_python(spark, scale, workspace):
    fixes = py_corrections(scale)
    expected = []
    for row in py_page_companies(scale):
        fix = fixes.get(row[0].upper()) if row[0] else None
        expected.append(tuple(row[:7]) + ((fix[1] if fix else row[7]), row[8]))
    expected.append(("SPY", "S&P 500", "N/A", "N/A", "N/A", "N/A", date(1957, 1, 1), 0, "1957"))
    got = companies.company_dimension_build(spark, data_dir(scale), workspace=workspace).collect()
    assert_same_rows([tuple(r) for r in got], expected)
    patches = []
    for row in py_page_companies(scale):
        fix = fixes.get(row[0].upper()) if row[0] else None
        if fix and fix[1] != row[7]:
            patches.append((row[0], row[7], fix[1], fix[0]))
    assert_same_rows([tuple(r) for r in companies.patch_company_cik(spark, data_dir(scale)).collect()], patches)


def py_universe(scale):
    tickers = {row[0].replace(".", "-") for row in py_page_companies(scale) if row[0]}
    return tickers | {"SPY"}


@pytest.mark.parametrize("scale", SCALES)
def test_universe_jobs_match_python(spark, scale):
    universe = py_universe(scale)
    assert sorted(r.ticker for r in companies.ticker_universe_job(spark, data_dir(scale)).collect()) == sorted(universe)
    snaps = defaultdict(list)
    for p in py_good_pages(scale):
        snaps[p[1]].append(p)
    changes = []
    for url, pages in snaps.items():
        pages.sort(key=lambda p: (p[2], p[0]))
        members = [{c[0] for c in py_table_rows(p[4]) if c and c[0]} for p in pages]
        for i in range(1, len(pages)):
            changes += [(url, pages[i][2], s, "added") for s in members[i] - members[i - 1]]
            changes += [(url, pages[i][2], s, "removed") for s in members[i - 1] - members[i]]
    got = [tuple(r) for r in companies.universe_changes_job(spark, data_dir(scale)).collect()]
    assert_same_rows(got, changes)
    marks, rows = {}, Counter()
    for r in table(scale, "equity_bars"):
        rows[r[13]] += 1
        if r[0] is not None and (r[13] not in marks or r[0] > marks[r[13]]):
            marks[r[13]] = r[0]
    as_of = date(2023, 1, 31)
    ranges = [(t, marks.get(t), (marks[t] + timedelta(days=1)) if t in marks else date(2019, 12, 31), as_of)
              for t in universe]
    assert_same_rows([tuple(r) for r in loads.catch_up_range_job(spark, data_dir(scale)).collect()], ranges)
    bad = [(t, b, e) for t, _, b, e in ranges if b > e]
    assert_same_rows([tuple(r) for r in loads.check_load_range(spark, data_dir(scale)).collect()], bad)
    stale = [(t, marks.get(t), (as_of - marks[t]).days if t in marks else None)
             for t in universe if t not in marks or marks[t] < as_of]
    assert_same_rows([tuple(r) for r in loads.stale_tickers_job(spark, data_dir(scale)).collect()], stale)
    symbols = {row[0] for row in py_page_companies(scale) if row[0]} | {"SPY"}
    unmatched = []
    for t, n in rows.items():
        if t is None:
            continue
        norm = any(s.replace(".", "-") == t for s in symbols)
        lit = t in symbols
        if not (norm and lit):
            unmatched.append((t, n, norm, lit))
    assert_same_rows([tuple(r) for r in equity.unmatched_tickers_job(spark, data_dir(scale)).collect()], unmatched)


# ---------------------------------------------------------------- landing audits, in plain Python

LAYOUT_RULES = {
    False: ["date"] + ["num"] * 4 + ["int"] + ["num"] * 4 + ["int"] + ["num"] * 2 + ["text"],
    True: ["date"] + ["num"] * 6 + ["int", "text"],
}


def py_reject_reason(line, crypto):
    cells = line.split(",")
    rules = LAYOUT_RULES[crypto]
    if len(cells) != len(rules) + 1:
        return "width"
    for cell, rule in zip(cells[1:], rules):
        if cell == "" or rule == "text":
            continue
        if rule == "date" and _py_date(cell) is None:
            return "type"
        if rule == "int" and not re.fullmatch(r"[+-]?\d+", cell):
            return "type"
        if rule == "num" and _py_number(cell) is None:
            return "type"
    return None


def py_price_objects(scale):
    for oid, name, uploaded, _, body in table(scale, "landing_objects"):
        m = NAME.fullmatch(name)
        if not m:
            continue
        lines = body.split("\n")
        if lines[-1] == "":
            lines = lines[:-1]
        yield oid, name, m.group(1), m.group(1) == "BTC", lines[1:]


@pytest.mark.parametrize("scale", SCALES)
def test_reject_rows_and_load_audit_match_python(spark, scale, workspace):
    rejects, audit_rows = [], []
    stored = {False: {(r[13], r[0]) for r in table(scale, "equity_bars")},
              True: {(r[8], r[0]) for r in table(scale, "crypto_bars")}}
    for oid, name, ticker, crypto, lines in py_price_objects(scale):
        bad = 0
        keys = set()
        for no, line in enumerate(lines, start=1):
            reason = py_reject_reason(line, crypto)
            if reason:
                rejects.append((oid, name, no, line, reason))
                bad += 1
            d = _py_date(line.split(",")[1] if "," in line else None)
            if d is not None:
                keys.add((ticker, d))
        audit_rows.append((oid, name, len(lines), bad, len(keys - stored[crypto])))
    got = audit.landing_reject_rows(spark, data_dir(scale), workspace=workspace).collect()
    assert_same_rows([tuple(r) for r in got], rejects)
    assert_same_rows([tuple(r) for r in audit.load_audit_job(spark, data_dir(scale)).collect()], audit_rows)


@pytest.mark.parametrize("scale", SCALES)
def test_scan_landing_batch_and_crypto_scan_match_python(spark, scale):
    batch_rows, crypto_rows = [], []
    for oid, name, ticker, crypto, lines in py_price_objects(scale):
        for no, line in enumerate(lines, start=1):
            cells = line.split(",")[1:] + [None] * 14
            if crypto:
                vals = [_py_cell(f, cells[i], True) for i, f in enumerate(CR_FIELDS)]
                crypto_rows.append((oid, no, *vals, cells[8] or None))
            elif name.endswith("Updated Data as of 2023-01-24"):
                vals = [_py_cell(f, cells[i], False) for i, f in enumerate(EQ_FIELDS)]
                batch_rows.append((oid, date(2023, 1, 24), ticker, *vals))
    assert_same_rows([tuple(r) for r in loads.scan_landing_batch(spark, data_dir(scale)).collect()], batch_rows)
    assert_same_rows([tuple(r) for r in loads.scan_crypto_csv(spark, data_dir(scale)).collect()], crypto_rows)


@pytest.mark.parametrize("scale", SCALES)
def test_crypto_payloads_match_python(spark, scale, workspace):
    from zoneinfo import ZoneInfo

    seen, flat, landed = set(), [], []
    for rid, ticker, _, _, requested, status, body in table(scale, "price_responses"):
        if rid in seen or status != 200 or ticker != "btcusd" or not body.lstrip().startswith("["):
            continue
        seen.add(rid)
        arr = json.loads(body)
        recs = (arr[0].get("priceData") or []) if arr else []
        batch = requested.astimezone(ZoneInfo("America/New_York")).date()
        for rec in recs:
            vals = [_py_date(rec.get("date"))] + [
                None if rec.get(f) is None else (int(float(rec[f])) if f == "tradesDone" else float(rec[f]))
                for f in CR_FIELDS[1:]
            ]
            flat.append((rid, "BTC", *vals))
            landed.append((batch, "BTC", *vals))
    assert_same_rows([tuple(r) for r in loads.flatten_crypto_payload(spark, data_dir(scale)).collect()], flat)
    got = loads.land_crypto_payloads(spark, data_dir(scale), workspace=workspace).collect()
    assert_same_rows([tuple(r) for r in got], landed)


@pytest.mark.parametrize("scale", SCALES)
def test_company_csv_load_matches_python(spark, scale, workspace):
    import csv as pycsv

    rows = set()
    for _, name, _, _, body in table(scale, "landing_objects"):
        if name != "Company Info":
            continue
        for rec in list(pycsv.reader(body.splitlines()))[1:]:
            c = (rec[1:] + [""] * 9)[:9]
            text = [v if v != "" else None for v in c]
            cik = int(c[7]) if re.fullmatch(r"[+-]?\d+", c[7] or "") else None
            rows.add(tuple(text[:6]) + (_py_date(c[6]), cik, text[8]))
    got = companies.company_csv_load(spark, data_dir(scale), workspace=workspace).collect()
    assert_same_rows([tuple(r) for r in got], list(rows))


@pytest.mark.parametrize("scale", SCALES)
def test_sector_daily_returns_match_python(spark, scale):
    stock = equity.equity_returns_job(spark, data_dir(scale)).collect()
    groups = defaultdict(list)
    for r in stock:
        groups[(r.GICS_Sector, r.date)].append(r.oneday_percent_change)
    expected = []
    for (sector, d), vals in groups.items():
        present = [v for v in vals if v is not None]
        expected.append((sector, d, len(present), sum(present) / len(present) if present else None))
    got = equity.sector_daily_returns_job(spark, data_dir(scale)).collect()
    assert_same_rows([tuple(r) for r in got], expected, 1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_sector_returns_by_horizon_match_python(spark, scale):
    stock = equity.equity_returns_job(spark, data_dir(scale)).collect()
    groups = defaultdict(list)
    for r in stock:
        for h in ("oneday", "fiveday", "twentyday"):
            groups[(r.GICS_Sector, r.date, h)].append(r[f"{h}_percent_change"])
    expected = []
    for (sector, d, h), vals in groups.items():
        present = [v for v in vals if v is not None]
        expected.append((sector, d, h, len(present), sum(present) / len(present) if present else None))
    got = equity.sector_returns_by_horizon_job(spark, data_dir(scale)).collect()
    assert_same_rows([tuple(r) for r in got], expected, 1e-9)
