"""The corpus operators against brute force on small rows, odd ones included."""

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockweave.llm.components import connected_components
from stockweave.llm import decontamination
from stockweave.llm.decontamination import leaked_passages, without_leaks
from stockweave.llm.language import add_language, page_languages
from stockweave.llm.licences import full_texts, licence_lines
from stockweave.llm.main_text import main_text
from stockweave.llm.near_copies import keep_first_copies, near_copy_groups
from stockweave.llm.quality import quality_verdicts
from stockweave.llm.repeats import without_repeats
from stockweave.llm.secrets import add_secrets, redact_secrets, secret_report
from stockweave.llm.tokens import BpeColumns, add_token_ids
from stockweave.llm.toxicity import toxicity_scores
from stockweave.llm.trigram_terms import trigram_query
from table_paths import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, token_ids string"
#: Made up for the tests.
SECRET = "password = Zq81kd02LmPq77"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(3, 8))) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(k, t, "en" if k % 2 else None, None if k == 0 else "a.org", None, "x")
                                  for k, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n ", "one", words(1, 400), words(1, 400), words(2, 30_000), "é€😀 <|endoftext|> x"]


def test_tokens_match_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    bpe, library = BpeColumns(spark, file), Tokenizer.from_file(file)
    docs = table(spark, ODD).withColumn("ids", bpe.encode("text")).withColumn("back", bpe.decode("ids"))
    for row in docs.collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_repeated_bytes_match_brute_force(spark):
    shared = words(9, 40)
    texts = [*ODD, f"{words(3, 20)} {shared} {words(4, 20)}", f"{shared[30:]} {shared}", "ab" * 300]
    found = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in without_repeats(table(spark, texts)).collect()}
    seen = set()
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        assert found[k] == (sum(gone), bytes(c for c, g in zip(data, gone) if not g)), k


def test_near_copies_match_brute_force(spark):
    base = words(5, 600).split()
    texts = [*ODD, *(" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 600, 60))]
    rows = near_copy_groups(table(spark, texts), 4, 4).collect()
    code = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {k: {k} for k in code}
    for a in code:
        for b in code:
            if (code[a] ^ code[b]).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for k in group[b]:
                    group[k] = group[a]
    assert {r.doc_id: r.component_id for r in rows} == {k: min(group[k]) for k in group}
    assert keep_first_copies(table(spark, texts), 4, 4).count() == len({min(g) for g in group.values()})


def test_components_of_a_path_and_no_links(spark):
    path = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in connected_components(path).collect()} == {(k, 0) for k in range(41)}
    assert connected_components(path.where("false")).count() == 0


def test_leaks_survive_a_changed_word(spark):
    item = words(6, 40)
    changed = item.replace(item.split()[7], "other", 1)
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short")], "item_id long, text string")
    docs = table(spark, [*ODD, f"{words(7, 50)} {changed.upper()}! {words(8, 50)}"])
    assert [(r.doc_id, r.item_id, r.edits) for r in leaked_passages(docs, items).collect()] == [(len(ODD), 1, 1)]


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 3_000])
def test_leaks_of_every_length_are_found_up_to_the_edit_bound(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    draw, items, texts, edited = random.Random(11), [], [], {}
    for size in (3, 5, 7, 10, 20, 60):
        for _ in range(30):
            item = ["".join(draw.choices("klmnopqr", k=8)) for _ in range(size)]
            passage = item.copy()
            edits = size // 5
            for at in draw.sample(range(size), edits):
                passage[at] = "changed"
            edited[len(items)] = edits
            items.append((len(items), " ".join(item)))
            texts.append(f"{words(len(items), 30)} {' '.join(passage)} {words(len(items) + 999, 30)}")
    # Text without spaces: a question as it is, and one with two other characters.
    question = "下列哪一种动物会在冬天进行冬眠并且在春天醒来请选择正确答案"
    items.append((len(items), question))
    texts += [f"前言{question}后记", question.replace("冬眠", "睡觉")]
    docs, table_of_items = table(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in leaked_passages(docs, table_of_items).collect()}
    assert found.pop((180, 180)) == 0 and found.pop((181, 180)) == 2
    assert all(doc == item and edits <= edited[item] for (doc, item), edits in found.items())
    for k in range(0, 180, 30):
        assert sum((d, d) in found for d in range(k, k + 30)) >= 27, items[k]
    assert without_leaks(docs, table_of_items).count() == 180 - len(found)


def test_secrets_are_found_and_redacted(spark):
    docs = table(spark, [*ODD, f"😀 {SECRET} end"])
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in add_secrets(docs).collect()}
    assert spans.pop(len(ODD)) == [("assign", 2, 2 + len(SECRET))] and not any(spans.values())
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean == {**dict(enumerate(ODD)), len(ODD): "😀 [secret] end"}
    assert trigram_query("[0-9a-f]{16,}") == [] and trigram_query("AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]


def test_whole_private_keys_are_redacted(spark):
    # Random characters made up for the test.
    draw = random.Random(8)
    lines = ["".join(draw.choices("abcXYZ0189+/", k=64)) for _ in range(50)] + ["aB3+/x9="]
    start, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    inside = "\n".join([start, "Proc-Type: 4,ENCRYPTED", "", *lines, end])
    docs = table(spark, [f"Keep this.\n{inside}\nAnd this.", "Keep this.\n" + "\n".join([start, *lines]) + "\nAnd this, too.",
                         f"{start}\\n{lines[0]}\\n{end} stays", f"{start}\n{lines[0]}", f"Only {start} is named, in prose."])
    assert [r.text for r in redact_secrets(docs).orderBy("doc_id").collect()] == [
        "Keep this.\n[secret]\nAnd this.", "Keep this.\n[secret]\nAnd this, too.", "[secret] stays", "[secret]",
        "Only [secret] is named, in prose."]


def test_small_languages_keep_their_name(spark):
    english, french = ("the of and with this that from which have been", "le la des avec cette que dans pour sont une")
    draw = random.Random(5)
    rows = [(k, " ".join(draw.choices((french if k % 121 == 0 else english).split(), k=40)), "fr" if k % 121 == 0 else "en",
             "a.fr" if k % 121 == 0 else "b.org", None, None) for k in range(3025)]
    found = add_language(spark.createDataFrame(rows, SCHEMA)).where("accepted").groupBy("lang", "language").count().collect()
    assert {tuple(r) for r in found} == {("fr", "fr", 25), ("en", "en", 3000)}


def test_markup_and_host_decide_about_short_pages(spark):
    english, french = "the of and with this that from which have been", "le la des avec cette que dans pour sont une"
    draw, rows = random.Random(5), []
    for k in range(200):
        lang, vocabulary, host = ("fr", french, "www.a.fr") if k % 4 == 0 else ("en", english, "b.org")
        text = " ".join(draw.choices(vocabulary.split(), k=60))
        rows.append((k, f"https://{host}/{k}", f'<!DOCTYPE html><HTML class=x lang="{lang}-XX"><body><p>{text}.</p></body></html>'))
    rows += [(200, "https://www.a.fr/x", "<html lang=fr><p>Zzz.</p>"), (201, "https://b.org/x", "<html lang='en'><p>Zzz.</p>"),
             (202, "not an address", "<p>the of and with this that from which have been</p>"), (203, None, None)]
    found = {r.page_id: r for r in page_languages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[k].language for k in range(200)] == ["fr" if k % 4 == 0 else "en" for k in range(200)]
    assert [found[k].language for k in range(200, 204)] == ["fr", "en", "en", "und"] and found[0].declared == "fr" and found[202].declared is None


def test_scores_and_verdicts_keep_every_row(spark):
    docs = table(spark, ODD)
    labels = spark.createDataFrame([(k, k % 2, k % 3 == 0) for k in range(8)], "doc_id long, quality int, toxic boolean").withColumn(
        "toxic", F.col("toxic").cast("int"))
    for rows in (docs, docs.where("false")):
        n = rows.count()
        assert toxicity_scores(rows, labels).where("score between 0 and 1").count() == n
        assert quality_verdicts(rows, labels).where("kept is not null").count() == n
        assert add_language(rows).where("language is not null").count() == n


def test_quality_learns_from_every_label(spark):
    # Made up: 12,000 plain texts, and 300 full of signs whose keys have the greatest hashes, so that no choice by hash holds them.
    rows = spark.range(12_300).select(F.col("id").alias("doc_id"), (F.row_number().over(Window.orderBy(F.xxhash64("id"))) <= 12_000).alias("good"))
    word = F.when(F.col("good"), "w").otherwise("#|#")
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), 60 + F.col("doc_id") % 9), lambda k: F.concat(word, k * 7919 + F.col("doc_id"))))
    docs = rows.select("doc_id", text.alias("text"), "good").cache()
    found = quality_verdicts(docs, docs.select("doc_id", F.col("good").cast("int").alias("quality"))).join(docs.select("doc_id", "good"), "doc_id")
    kept = {r.good: r.share for r in found.groupBy("good").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[True] >= 0.98 and kept[False] < 0.1, kept


def test_clashing_columns_and_repeated_rows_change_nothing(spark):
    names = ["quality", "toxic", "key", "_key", "doc", "runs", "parts", "kinds", "_kinds", "_host", "_row", "row", "whole", "id",
             "secrets", "language", "fingerprint", "component_id", "leak", "found", "s", "x", "of", "start", "end", "_pairs"]
    plain = table(spark, [*ODD, f"{words(3, 60)} {SECRET}", words(4, 60)]).drop("token_ids")
    docs = plain.union(plain.where("doc_id = 8")).cache()
    other = docs.select("*", *(F.lit("y").alias(name) for name in names))
    labels = spark.createDataFrame([(k, k % 2, k % 2) for k in range(10)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, words(4, 60))], "item_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for operator in (lambda d: quality_verdicts(d, labels), lambda d: toxicity_scores(d, labels), without_repeats, secret_report,
                     redact_secrets, add_language, lambda d: near_copy_groups(d, 4, 4), lambda d: keep_first_copies(d, 4, 4),
                     lambda d: leaked_passages(d, items), lambda d: without_leaks(d, items), lambda d: add_token_ids(d, file), licence_lines):
        expected, found = operator(docs), operator(other)
        common = [c for c in expected.columns]
        assert sorted(map(str, found.select(common).collect())) == sorted(map(str, expected.collect()))
        assert operator(other.where("false")).count() == 0
    # A document that is given twice does not repeat itself.
    assert [r.n_removed for r in without_repeats(docs).where("doc_id = 8").collect()] == [0, 0]


def test_most_held_out_toxic_texts_are_found(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    found = toxicity_scores(docs, labels).where("held_out").join(labels.where("toxic in (0, 1)"), "doc_id")
    n = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] >= 0.8 * (n[1, 1] + n[1, 0]) and n[1, 1] >= 0.9 * (n[1, 1] + n[0, 1]), n


def test_licence_lines(spark):
    docs = table(spark, [*ODD, "Intro.\nreleased under the mit license!\nEnd."])
    assert [(r.doc_id, r.line, r.licence) for r in licence_lines(docs).collect()] == [(len(ODD), 2, "MIT")]


def test_licences_are_found_across_lines_and_inside_sentences(spark):
    texts = dict(full_texts())
    mit = texts["MIT"].split()
    wrapped = "\n".join(" ".join(mit[k:k + 7]) for k in range(0, len(mit), 7))
    docs = table(spark, [
        *ODD, f"{words(3, 50)}\n{wrapped}\n{words(4, 50)}", f"Copyright\n\n{texts['GPL-3.0']}", texts["BSD-2-Clause"],
        "The tool by A. Author is released under the MIT License, see the file LICENSE for more of it.",
        "# This program is free software: you can redistribute it\n# and/or modify it under the terms of the GNU General\n"
        "# Public License as published by the Free Software\n# Foundation, either version 3 of the License, or (at\n"
        "# your option) any later version.", "Released under the MIT License.\nReleased under the MIT License."])
    n = len(ODD)
    assert sorted((r.doc_id, r.line, r.licence) for r in licence_lines(docs).collect()) == [
        (n, 2, "MIT"), (n + 1, 3, "GPL-3.0"), (n + 2, 1, "BSD-2-Clause"), (n + 3, 1, "MIT"), (n + 4, 1, "GPL-3.0"),
        (n + 5, 1, "MIT"), (n + 5, 2, "MIT")]


def test_main_text_leaves_the_frame_out():
    body = "A long sentence with words, and more words; it goes on. " * 3
    page = (f"<header>Site</header><div class='menu'><a>x</a></div><div><h2>Title</h2><p>{body}<p>Short &amp; sweet.</div>"
            f"<div class='comments'><p>{body}</div><footer>f</footer>")
    assert main_text(page) == f"Title\n{body.strip()}\nShort & sweet."
    assert main_text(None) == main_text("") == main_text("<script>x</script>") == ""


def test_main_text_needs_no_names_to_leave_links_out():
    body = "A long sentence with words, and more words; it goes on. " * 3
    links = "".join(f"<li><a href='/{k}'>Another story {k}</a></li>" for k in range(5))
    page = f"<article><h1>Title</h1><p>{body}</p><p>Short.</p><p>{body}</p><h2>More</h2><ul>{links}</ul><div>Accept all</div></article>"
    assert main_text(page) == f"Title\n{body.strip()}\nShort.\n{body.strip()}"


def test_main_text_survives_a_wrapper_with_a_side_name():
    body = "A long sentence with words, and more words; it goes on. " * 3
    inner = f"<div class='menu'><a>Home</a></div><div><h1>Title</h1><p>{body}</p><p>{body}</p></div><div class='comments'><p>{body}</p></div>"
    for start, end in (("<div class='layout has-sidebar'>", "</div>"), ("<div class='widget'>", "</div>"), ("<form id='aspnetForm'>", "</form>")):
        assert main_text(f"<body>{start}{inner}{end}</body>") == f"Title\n{body.strip()}\n{body.strip()}"


def test_main_text_keeps_the_short_parts_of_an_article():
    body = "A long sentence with words, and more words; it goes on. " * 4
    parts = (f"<h1>Cake</h1><p>{body}</p><ul><li>Flour</li><li>2 eggs</li></ul><p>{body}</p><pre>mix(all)</pre><p>{body}</p>"
             f"<blockquote>Yum</blockquote><p>{body}</p><table><tr><th>Size<th>Time<tr><td>L<td>40</table><p>{body}</p><ol><li>Serve</ol>")
    text = "\n".join(["Cake", body.strip(), "Flour", "2 eggs", body.strip(), "mix(all)", body.strip(), "Yum", body.strip(),
                      "Size", "Time", "L", "40", body.strip(), "Serve"])
    menu = "<nav><ul><li><a href='/a'>News</a></li><li><a href='/b'>Sport</a></li></ul></nav>"
    for page in (f"<body>{menu}<article>{parts}</article><footer>Imprint</footer></body>",
                 f"<head><title>x</title><body>{menu}<div>{parts}</div><footer>Imprint, contact, and more. All rights reserved.</footer>"):
        assert main_text(page) == text


def test_main_text_of_short_pages_and_of_pages_with_many_comments():
    assert main_text("<body><h1>Note</h1><p>Closed today.</p><footer>Shop Ltd, Main Street 1, all rights reserved.</footer></body>") == (
        "Note\nClosed today.")
    body = "A long sentence with words, and more words; it goes on. " * 3
    comments = "".join(f"<div class='comment'><p>{body}</p></div>" for _ in range(8))
    assert main_text(f"<article><p>{body}</p></article><section id='comments'>{comments}</section>") == body.strip()
    assert main_text(f"<body class='comments-open'><p>{body}</p></body>") == body.strip()
