"""Operators against plain versions that do one thing at a time: a rule, a bit, an entry."""

import random
from collections import defaultdict

from gambit.llm import sharding, toxicity, url_filter


def plain_judge(url):
    """Host, path and the longest rule that fits, checked rule by rule."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    best = (None, None)
    for name, start, verdict in url_filter.RULES:
        under = host.split(".")[-len(name.split(".")):] == name.split(".")
        if under and path.startswith(start) and len(name + start) > len(best[0] or ""):
            best = name + start, verdict
    return host, path, best


def test_urls_rule_by_rule(spark):
    rng = random.Random(3)
    parts = [["", "http://", "HTTPS://", "x://y://", "//"], ["", "a.", "WWW.", "not"], ["example.org", "Example.ORG", "org", "b.com", "com", "É.net", ""],
             ["", "/", "?", "#", ":80"], ["", "es/", "en/1", "en/2", "fr/", "de/", "DE/", "\n/de/"], ["", "?q=/de/", "#://x.org/", "/fr/"]]
    urls = [None, *("".join(rng.choice(p) for p in parts) for _ in range(1500))]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, (rule, verdict) = plain_judge(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule), urls[row.page_id]
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_a_directory_split_bit_by_bit(spark):
    rng, limit = random.Random(4), 500
    # Some addresses share 30 bits, so that splitting takes several rounds.
    starts = ["", *("".join(rng.choices("01", k=30)) for _ in range(3))]
    rows = [(rng.choice(starts), rng.choice([0, 1, 40, 499, 500])) for _ in range(400)]
    rows = [(start + "".join(rng.choices("01", k=sharding.ADDRESS_BITS - len(start))), n) for start, n in rows]
    expected, open_buckets = {}, {"": rows}
    while open_buckets:
        split = defaultdict(list)
        for prefix, held in open_buckets.items():
            size = sum(n for _, n in held)
            if size <= limit:
                expected[prefix] = size
                continue
            for address, n in held:
                split[address[:len(prefix) + 1]].append((address, n))
        open_buckets = split
    rounds = sharding.directory(spark.createDataFrame(rows, "_address string, _bytes long"), limit)
    assert len(rounds) > 2
    assert {r.shard: r.shard_bytes for _, entries in rounds for r in entries.where("shard is not null").collect()} == expected


def test_lexicon_hits_entry_by_entry():
    rng = random.Random(5)
    for _ in range(300):
        words = ["".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(8)]
        entries = {f" {w}{rng.choice(['', ' '])}": rng.randint(1, 9) / 2 for w in rng.choices(words, k=5)}
        exceptions = frozenset(f" {a} {b} " for a, b in zip(rng.choices(words, k=2), rng.choices(words, k=2)))
        text = f" {' '.join(rng.choices(words, k=15))} "
        excused = {k for phrase in exceptions for at in range(len(text)) if text.startswith(phrase, at)
                   for k in range(at, at + len(phrase) - 1)}
        expected = {}
        for at in set(range(len(text))) - excused:
            weights = [w for entry, w in entries.items() if text.startswith(entry, at)]
            if weights:
                expected[at] = max(weights)
        assert toxicity.hits(toxicity.Lexicon(entries, exceptions).automaton(), text) == expected
