import random
import re

from compare import spark_rows

from tallyho.functions.logs import parse_access_log


def _part(text):
    return None if text in (None, "", "-") else text


def parse_by_rules(line):
    """The access log rules written out step by step in plain Python."""
    space = line.find(" ")
    host = _part(line if space < 0 else line[:space])
    ts, rest = None, line
    open_b = line.find("[")
    if open_b >= 0:
        close_b = line.find("]", open_b + 1)
        if close_b >= 0:
            ts, rest = line[open_b + 1:close_b], line[close_b + 1:]
    method = endpoint = protocol = status = size = None
    q1 = rest.find('"')
    q2 = rest.find('"', q1 + 1) if q1 >= 0 else -1
    if q1 >= 0 and q2 >= 0:
        words = [w for w in rest[q1 + 1:q2].split(" ") if w]
        method, endpoint, protocol = (_part(words[i]) if len(words) > i else None for i in range(3))
        tokens = [t for t in rest[q2 + 1:].split(" ") if t]
        if tokens and re.fullmatch(r"[0-9]{3}", tokens[0]):
            status = int(tokens[0])
        if len(tokens) > 1 and re.fullmatch(r"[0-9]+", tokens[1]) and int(tokens[1]) < 2**63:
            size = int(tokens[1])
    return host, _part(ts), method, endpoint, protocol, status, size


def test_parser_follows_the_rules_on_every_line(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/access_log.parquet").select("line_id", "line")
    got = {r[0]: tuple(r[1:]) for r in spark_rows(parse_access_log(lines))}
    for line_id, line in spark_rows(lines):
        assert got[line_id] == parse_by_rules(line), line


def test_parser_follows_the_rules_on_odd_lines(spark):
    rnd = random.Random(7)
    pieces = ["h", "10.0.0.1", "-", " ", "  ", "[", "]", '"', "GET", "/a?x=1", "HTTP/1.1", "200", "404", "12",
              "99999999999999999999", "01/Jan/2024:00:00:00 +0100", "\t", "é", "x y"]
    # Made-up, deliberately malformed log lines built from random pieces.
    odd = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 12))) for _ in range(400)]
    odd += ['a - - [t] "GET /b HTTP/1.0" 301 -', '"q" [t] x', "[x] no quotes", 'h [a "b] "c d e f" 1234 5']
    df = spark.createDataFrame(list(enumerate(odd)), "line_id long, line string")
    got = {r[0]: tuple(r[1:]) for r in spark_rows(parse_access_log(df))}
    for i, line in enumerate(odd):
        assert got[i] == parse_by_rules(line), repr(line)


def amount_by_rules(line):
    """The amount log rules in plain Python: trim spaces, split on space runs."""
    tokens = re.split(" +", line.strip(" "))

    def number(i):
        tok = tokens[i] if len(tokens) > i else None
        if tok is not None and re.fullmatch(r"[0-9]+", tok) and int(tok) < 2**63:
            return int(tok)
        return None

    day = tokens[1] if len(tokens) > 1 and tokens[1] != "" else None
    return number(0), day, number(2)


def test_amount_parser_follows_the_rules(spark, sf001):
    from tallyho.functions.logs import parse_amount_log

    rnd = random.Random(3)
    pieces = ["1", "12", " ", "  ", "Friday", "fri", "n/a", "99999999999999999999", "#", "x", "0"]
    # Made-up amount lines, some deliberately malformed.
    odd = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 8))) for _ in range(300)]
    real = [r[0] for r in spark_rows(spark.read.parquet(f"{sf001}/amount_log.parquet").select("line"))]
    lines = odd + real
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    got = {r[0]: tuple(r[1:]) for r in spark_rows(parse_amount_log(df))}
    for i, line in enumerate(lines):
        assert got[i] == amount_by_rules(line), repr(line)


def test_word_counts_follow_the_rules(spark, sf001):
    from collections import Counter

    import regex

    from tallyho.plans import books

    lines = [r[0] for r in spark_rows(spark.read.parquet(f"{sf001}/book_lines.parquet").select("text"))]
    unicode_words = Counter(w for line in lines for w in regex.split(r"[^\p{L}\p{Nd}_]+", line.lower()))
    ascii_words = Counter(w.lower() for line in lines for w in re.split(r"[^A-Za-z0-9_]+", line))
    assert dict(spark_rows(books.word_count_unicode(spark, sf001))) == dict(unicode_words)
    assert dict(spark_rows(books.word_count_ascii(spark, sf001))) == dict(ascii_words)
