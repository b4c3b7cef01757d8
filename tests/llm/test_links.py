"""Operators on pairs and groups: near copies, benchmark passages, archives, hosts, licences."""

import hashlib
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerlark.llm import decontamination, host_trust, license_scan, near_duplicates, web_archive
from ledgerlark.llm.graph import connected_components
from ledgerlark.llm.staging import stage
from ledgerlark.session import shared_work_dir
from tests.llm.helpers import by_text, documents, lower_ascii, odd_texts, prose


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(100 + i, 100) for i in range(1, 40)] + [(5, 5), (7, 6), (6, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert got == {i: 10 for i in range(10, 31)} | {i: 100 for i in range(100, 140)} | {6: 6, 7: 6}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def _components(rows):
    sets, links = [], {}
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(rows)))

    def top(x):
        return x if parent[x] == x else top(parent[x])

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            parent[top(b)] = top(a)
    for x, (doc_id, _) in enumerate(rows):
        links.setdefault(top(x), []).append(doc_id)
    return [(doc_id, len(sets[x]), min((i for i in links[top(x)] if i is not None), default=None)) for x, (doc_id, _) in enumerate(rows)]


def test_near_duplicates_equal_all_pairs(spark):
    # Made-up copies with more and more edits, so that some link only through others.
    words = prose(9, 200).split()
    chain = [(1000 + i, " ".join(words[:3 * i] + prose(50 + i, 3 * i).split() + words[6 * i:])) for i in range(12)]
    edits = [(2000 + i, " ".join(w if (j * 31 + i * 17) % 97 else f"new{i}" for j, w in enumerate(words))) for i in range(40)]
    rows = odd_texts() + chain + edits
    got = near_duplicates.group_near_duplicates(documents(spark, rows, extra=True)).collect()
    assert by_text(map(tuple, got)) == by_text(_components(rows))
    assert near_duplicates.group_near_duplicates(documents(spark, [])).count() == 0


def test_one_document_of_each_group_stays(spark):
    kept = near_duplicates.keep_one_of_each_group(documents(spark))
    assert kept.columns == documents(spark).columns
    assert by_text(r.doc_id for r in kept.collect()) == by_text([1, 5, 6, 7, 8, 9, 11, 13, None, None, 14])
    # A repeated id takes no other text with it, a copy without an id goes, and clashing columns stay.
    rows = [(1, prose(60, 50)), (2, prose(60, 50)), (2, prose(61, 50)), (None, prose(60, 50)), (3, prose(62, 50)), (3, prose(62, 50))]
    table = documents(spark, rows, extra=True).withColumns({name: F.lit(name) for name in ("_row", "_blank", "row", "copy", "document", "blank")})
    kept = near_duplicates.keep_one_of_each_group(table)
    assert kept.columns == table.columns
    assert by_text((r.doc_id, r.text, r.copy) for r in kept.collect()) == by_text([(1, prose(60, 50), "copy"), (2, prose(61, 50), "copy"), (3, prose(62, 50), "copy")])
    assert near_duplicates.keep_one_of_each_group(documents(spark, [])).count() == 0


def test_every_shared_passage_is_found(spark):
    shared, short = prose(21, 14), "Only four words here"
    items = [(1, shared + " " + prose(22, 20)), (2, short), (3, None), (4, "..."), (5, shared), (None, prose(23, 12))]
    rows = odd_texts() + [(50, prose(24, 30) + "\n" + shared.upper() + "! " + prose(25, 9)), (51, "so only FOUR words, here."), (52, shared), (53, " ".join(shared.split()[:9])),
                          (54, prose(23, 12))]
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    wanted = []
    for doc_id, text in rows:
        ours, hit, found = re.findall(word, lower_ascii(text)), set(), set()
        for item_id, passage in items:
            theirs = re.findall(word, lower_ascii(passage))
            size = min(10, len(theirs))
            windows = {tuple(theirs[k:k + size]) for k in range(len(theirs) - size + 1)} if size else set()
            for k in range(len(ours) - size + 1):
                if tuple(ours[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= {str(item_id)} if item_id is not None else set()
        wanted.append((doc_id, len(ours), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.measure_contamination(documents(spark, rows, extra=True), benchmark).drop("row_key")
    assert by_text(map(tuple, got.collect())) == by_text(wanted)
    clean = decontamination.drop_contaminated(documents(spark, rows), benchmark)
    assert by_text(r.doc_id for r in clean.collect()) == by_text(i for i, _, hit, _ in wanted if not hit)
    assert decontamination.measure_contamination(documents(spark), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_loser_tree_merges_any_runs():
    for runs in ([], [[]], [[1, 3]], [[2, 2], [], [1, 5]], [[5], [4], [3], [2, 9], [1]], [[i] for i in range(9, 0, -1)]):
        assert list(web_archive.LoserTree([list(run) for run in runs])) == sorted(sum(runs, []))


def test_archives_give_back_every_page(spark):
    long = "<p>" + prose(31, 60) + "</p>"
    pages = [(5, "http://b.example/x y\n", long), (3, "http://a.example/", long), (4, "http://a.example/", "short"), (6, None, "short"), (7, "no scheme", None),
             (3, "http://a.example/", long), (None, "http://c.example/", long), (8, "http://a.example/", "é" * 50)]
    folder = shared_work_dir(spark, "archives")
    index = web_archive.archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("node", F.lit(1)), folder)
    got = web_archive.read_captures(index, folder).drop("url").collect()
    wanted = [(i, len(body := (h or "").encode()), hashlib.sha256(body).hexdigest(), *(("revisit", 3) if h == long and i != 3 else ("response", None))) for i, _, h in pages]
    assert by_text(map(tuple, got)) == by_text(wanted)
    order = [(r.url_key, r.captured_at, r.page_id or -1) for r in index.collect()]
    assert order == sorted(order)


def test_stored_index_keeps_its_order_over_many_ranges(spark):
    # A third of the made-up captures are of one URL.
    url = F.when(F.col("id") % 3 == 0, "http://hot.example/").otherwise(F.concat(F.lit("http://h"), F.col("id") * 7919 % 400, F.lit(".example/")))
    pages = spark.range(0, 3000, 1, 7).select((F.col("id") * 31 % 3000).alias("page_id"), url.alias("url"), F.lit("x").alias("html"))
    day = F.timestamp_seconds(F.col("page_id") % 5 * 86400)
    entries = web_archive.write_archives(web_archive.plan_records(pages, day), shared_work_dir(spark, "archives"))
    stored = stage(web_archive.merge_indexes(entries, range_entries=200), "capture-index")
    assert stored.select(F.shiftright("position", 33)).distinct().count() > 10
    order = [(r.url_key, r.captured_at, r.page_id) for r in stored.orderBy("position").collect()]
    assert len(order) == 3000 and order == sorted(order)


@pytest.mark.parametrize(("url", "host", "path", "rule"), [
    ("http://WWW.Example.NET/en/a?x=/de/", "www.example.net", "/en/a", "example.net/en/"), ("https://x.net/", "x.net", "/", "net/"), ("https://x.net", "x.net", "", None),
    ("http://notexample.com/de/", "notexample.com", "/de/", None), ("example.com/de/", "", "", None), (None, "", "", None), ("a://b.org#/fr/", "b.org", "", None)])
def test_rules_fit_hosts_and_paths(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url)], "page_id bigint, url string")
    row = pages.select(host_trust.host_of(F.col("url")).alias("host"), host_trust.path_of(F.col("url")).alias("path")).select("*", host_trust.match_rule(host_trust.RULES).alias("rule")).first()
    assert (row.host, row.path, row.rule.name if row.rule else None) == (host, path, rule)


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    # Made-up pages: a good host links to one host, and another host links to a blocked one.
    pages = spark.createDataFrame([
        (1, "http://good.example.net/en/", '<a href="http://Friend.com/x">f</a>'), (2, "http://friend.com/", None), (3, "http://bad.net/", '<a href="/own">o</a>'),
        (4, "http://farm.com/", "<a class=x href='//bad.net'>b</a>"), (5, "http://alone.com/", ""), (6, None, None)], "page_id bigint, url string, html string")
    got = {r.page_id: r.verdict for r in host_trust.judge_pages(pages, host_trust.page_links(pages)).collect()}
    assert got == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow"}


def test_distrust_reaches_hosts_at_the_end_of_a_long_chain(spark):
    # Made-up pages: each host links to the next one, and the last to a blocked host.
    hosts = [f"h{i}.com" for i in range(11)] + ["bad.net"]
    pages = spark.createDataFrame([(i, f"http://{host}/") for i, host in enumerate(hosts)], "page_id bigint, url string")
    links = spark.createDataFrame(list(zip(hosts, hosts[1:])), "source string, target string")
    got = {r.page_id: (r.verdict, r.distrust) for r in host_trust.judge_pages(pages, links).collect()}
    assert {i: verdict for i, (verdict, _) in got.items()} == dict.fromkeys(range(12), "block")
    assert all(abs(distrust - 0.15 * 0.85 ** (11 - i)) < 1e-9 for i, (_, distrust) in got.items())


def test_licences_come_from_notices_or_the_nearest_folder(spark):
    # Made-up files.
    files = [(1, "a/LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software"), (2, "a/b/c.txt", "no notice"),
             (3, "a/b/LICENSE.md", "Licensed under CC BY 4.0."), (4, "d/x.py", "code\n# Licensed under the Apache License, Version 2.0.\ncode"), (5, "d/y.py", None), (6, None, ""), (7, "a/z", "z"), (None, "a/b/q", "q")]
    got = license_scan.scan_licenses(spark.createDataFrame(files, "doc_id bigint, path string, text string").withColumn("line", F.lit(1))).collect()
    assert by_text((r.doc_id, r.license, r.origin, r.license_folder) for r in got) == by_text([
        (1, "MIT", "notice", None), (2, "CC-BY-4.0", "folder", "a/b"), (3, "CC-BY-4.0", "notice", None), (4, "Apache-2.0", "notice", None),
        (5, None, "none", None), (6, None, "none", None), (7, "MIT", "folder", "a"), (None, "CC-BY-4.0", "folder", "a/b")])


# Standard headers, with made-up names and code around them.
MPL_HEADER = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
int main() { return 0; }"""
GNU_HEADER = """# Copyright (C) 2020 A. Nobody
#
# This {work} is free software; you can redistribute it and/or modify
# it under the terms of the GNU {kind} Public License as published by
# the Free Software Foundation; either version {version} of the License, or
# (at your option) any later version.
import os"""


def test_wrapped_headers_and_whole_licence_files_are_found(spark):
    texts = dict(license_scan.license_texts())
    files = [("mpl.c", MPL_HEADER, "MPL-2.0"), ("prose.txt", "A story.\n" + MPL_HEADER[3:].split(" */")[0].replace("\n * ", "\n") + "\nThe end.", "MPL-2.0"),
             ("apache/LICENSE", texts["Apache-2.0"], "Apache-2.0"), ("apache/deep/code.py", "x = 1", "Apache-2.0"), ("other/LICENSE", "All rights reserved. No license is given.", None)]
    frame = spark.createDataFrame([(i, path, text) for i, (path, text, _) in enumerate(files)], "doc_id bigint, path string, text string")
    got = {r.path: r.license for r in license_scan.scan_licenses(frame).collect()}
    assert got == {path: license for path, _, license in files}


def test_versions_and_kinds_of_licences_are_told_apart(spark):
    kinds = [("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"), ("LGPL-2.1", "library", "Lesser General", "2.1"),
             ("LGPL-3.0", "library", "Lesser General", "3"), ("AGPL-3.0", "program", "Affero General", "3")]
    files = [(name, f"{name}.py", GNU_HEADER.format(work=work, kind=kind, version=version)) for name, work, kind, version in kinds]
    files += [(name, f"{name}.txt", " ".join(GNU_HEADER.format(work=work, kind=kind, version=version).replace("#", "").split("\n")[2:-1])) for name, work, kind, version in kinds]
    files += [(name, f"{name}/LICENSE", text) for name, text in license_scan.license_texts()]
    files += [(name, f"{name}.c", "/*\n * " + text.replace("\n", "\n * ") + "\n */\nint x;") for name, text in license_scan.license_texts() if name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")]
    frame = spark.createDataFrame(files, "doc_id string, path string, text string")
    got = {r.path: r.license for r in license_scan.scan_licenses(frame).collect()}
    assert got == {path: name for name, path, _ in files}
