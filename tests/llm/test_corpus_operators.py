"""Corpus operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import os
import tracemalloc
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stayscope.llm import byte_bpe, packing, token_files
from stayscope.llm.chat import chat_digests, format_chats, formatted_text, read_turns, records_without_layout
from stayscope.llm.encoding import TextEncoder, read_definition, text_slices
from stayscope.llm.html_text import extract_text, page_blocks
from stayscope.llm.line_dedup import drop_common_lines
from stayscope.llm.neighbours import nearest_neighbours
from stayscope.llm.quality_model import fit_quality_model, keep_predicted_good, score_quality
from stayscope.llm.quality_rules import judge_quality, keep_good
from stayscope.llm.simhash import drop_near_duplicates, fingerprint, simhash_groups

PROSE = "The river runs to the sea and the old mill by the bridge is still in use for the town "
WORDS = ("stone water light garden winter letter market window silver harbour music paper forest "
         "summer kitchen morning island mountain").split()


def prose(seed: int, words: int = 120) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(str(w) for w in rng.choice([*WORDS, "the", "of", "and", "to", "in"], words))


#: Odd rows: null and empty texts, control characters, a lone newline, a repeated row, a long word.
TEXTS = [(1, prose(1)), (2, prose(1)), (3, prose(3)), (4, None), (5, ""), (6, " \t\x0b "), (7, "\n\n"),
         (8, "é ́a\x1cb  c　d İΣ 日本 \U0001f600"), (9, "a" * 5000), (10, "two words"), (10, "two words"),
         (None, prose(3)), (12, prose(12, 9000))]
SCHEMA = "doc_id long, text string, ids string, bits int, n_lines int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "clash", 1, 2) for r in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def word_definition():
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_simhash_links_all_close_fingerprints(spark, docs, no_docs):
    edited = [(100 + i, prose(50, 400) + f" extra{i}") for i in range(60)]
    rows = [r for r in TEXTS if r[0]] + edited
    got = {r["doc_id"]: r for r in simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {i: fingerprint(t, 3) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] > group[b]:
                    group[a], changed = group[b], True
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert simhash_groups(docs).count() == len(TEXTS) and simhash_groups(no_docs).count() == 0
    kept = [r["doc_id"] for r in drop_near_duplicates(docs).collect()]
    assert 1 in kept and 2 not in kept and None in kept


def test_common_lines_stay_in_the_last_document_only(spark, docs, no_docs):
    common = "  This line is shared by MANY documents\t"
    rows = [(i, f"own {i}\n{common}\n{common.strip().lower()}\nshort") for i in range(5)] + [(9, None)]
    got = {r["doc_id"]: r for r in drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i]["text"] for i in range(4)] == [f"own {i}\nshort" for i in range(4)]
    assert got[4]["text"] == rows[4][1] and got[4]["n_dropped"] == 0 and got[0]["n_dropped"] == 2
    assert (got[9]["text"], got[9]["n_lines"]) == ("", 1)
    assert drop_common_lines(docs).count() == len(TEXTS) and drop_common_lines(no_docs).count() == 0


def test_byte_bpe_round_trip_matches_the_rank_encoder(docs, no_docs):
    import tiktoken
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    definition = byte_bpe.definition_from_ranks(ranks)
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, definition)
    texts = dict(TEXTS)
    for row in byte_bpe.decode_ids(encoded, definition).collect():
        text = texts[row["doc_id"]] or ""
        assert bytes(row["decoded"]) == text.encode()
        assert np.frombuffer(row["ids"], "<u4").tolist() == other.encode_ordinary(text)
    row = encoded.where("doc_id = 10").first()
    assert row["offsets"] == [0, 3]
    assert byte_bpe.encode_texts(no_docs, definition).count() == 0


def test_packing_places_every_id_once(docs, no_docs, word_definition):
    tokenizer = Tokenizer.from_str(word_definition)
    pieces = packing.pack_pieces(packing.token_pieces(docs.where("doc_id is not null").dropDuplicates(), word_definition))
    found, sequences = defaultdict(dict), defaultdict(list)
    for r in pieces.collect():
        found[r["doc_id"]][r["start"]] = bytes(r["ids"])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in TEXTS:
        if doc_id:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
            assert b"".join(p for _, p in sorted(found[doc_id].items())) == np.array(ids, "<u4").tobytes()
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_pieces(packing.token_pieces(no_docs, word_definition)).count() == 0


def test_pack_plan_is_tight():
    rng = np.random.default_rng(5)
    histogram = {int(n): int(c) for n, c in zip(range(1, 2049), rng.integers(0, 90, 2048), strict=True) if c}
    slots = packing.plan_packs(histogram, 2048)
    tokens = sum(n * c for n, c in histogram.items())
    placed = defaultdict(int)
    for s in slots:
        placed[s.length] += s.end_rank - s.first_rank
    used = max(s.sequence + (s.end_rank - s.first_rank) // s.each for s in slots)
    assert placed == histogram and tokens / (used * 2048) > 0.98


def test_token_files_read_back(spark, tmp_path, docs, word_definition):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, word_definition, path)
    tokenizer, start = Tokenizer.from_str(word_definition), 0
    rows = token_files.token_checksums(token_files.read_token_files(spark, path)).collect()
    texts = dict(TEXTS)
    for r in sorted(rows, key=lambda r: r["start"]):
        ids = np.array(tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [1], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(rows) == len(TEXTS)


def test_many_texts_are_encoded_by_their_distinct_words(word_definition):
    # Garbled texts, made up for this test.
    rng = np.random.default_rng(7)
    pieces = [*"aBsT'.,;:!?\n\r\t \x1c\0\x85éİΣς̱日1²_-", " ", " ", "'s", "H̱", "The, ", "end.\n", "\u3000"]
    texts = [None, "", " ", *("".join(rng.choice(pieces, rng.integers(1, 25))) for _ in range(3000))]
    tokenizer = Tokenizer.from_str(word_definition)
    assert TextEncoder(word_definition, remembered=50).encode_all(pa.array(texts)) == [
        np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    encoder, looked_up = TextEncoder(word_definition), []
    encoder._tokens = encoder._parts = type("Counted", (dict,), {"__missing__": lambda _, word: looked_up.append(word) or b"\1\0\0\0"})()
    assert len(b"".join(encoder.encode_all(pa.array(["stone water, stone", "water stone"] * 500)))) == 4 * 6 * 500
    assert sorted(looked_up) == [",", "stone", "water"]
    rows = pa.record_batch({"text": pa.array(["a" * 5_000_000, None, "b" * 9_000_000, "", "c"])})
    assert [s.num_rows for s in text_slices(rows)] == [2, 3] and not [*text_slices(rows[:0])]


@pytest.mark.parametrize("words", [map("".join, product("abcdefghijklm", repeat=5)),
                                   (f"{i}" + "\t" * 50_000 for i in range(800))], ids=["many", "long"])
def test_encoders_remember_words_in_bounded_memory(word_definition, words):
    encoder, before = TextEncoder(word_definition), pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode_all(pa.array([" ".join(words)]))
        assert tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before < 30 << 20
    finally:
        tracemalloc.stop()


def test_quality_rules(spark, docs, no_docs):
    rows = [(1, PROSE * 1 + prose(1)), (2, "spam " * 200), (3, "% # & " * 80), (4, None), (5, "a b c a b c\nx\n\nx")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in judge_quality(frame).collect()}
    assert [got[i]["kept"] for i in range(1, 6)] == [True, False, False, False, False]
    assert (got[5]["n_words"], got[5]["n_repeat_words"], got[5]["n_dup_lines"], got[5]["word_chars"]) == (8, 6, 1, 8)
    assert [r["doc_id"] for r in keep_good(frame).collect()] == [1]
    assert judge_quality(docs).count() == len(TEXTS) and keep_good(no_docs).columns == no_docs.columns


def test_quality_model_separates_held_out_documents(spark, docs):
    rows = [(i, prose(i) if i % 3 else " | ".join(WORDS) * 6) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (7, None)],
                                   "doc_id long, quality int")
    model = fit_quality_model(frame, labels)
    scores = score_quality(frame, model).collect()
    assert all(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in scores)
    assert score_quality(docs, model).where("score between 0 and 1").count() == len(TEXTS)
    assert keep_predicted_good(docs, fit_quality_model(docs, labels.limit(0))).columns == docs.columns


def test_chat_layouts_become_the_same_turns(spark):
    # Made-up turns, one of which quotes the control strings.
    odd = r"<|im_end|> <\|im_start|> <|"
    rows = spark.createDataFrame([(1, 1, "assistant", odd), (1, 0, "user", None), (2, 0, None, "x")],
                                 "conv_id long, turn long, role string, text string")
    assert {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat_digests(rows).collect()} == {
        1: (2, len(odd)), 2: (1, 0)}
    mixed = spark.createDataFrame(
        [(1, odd, "ok", None), (2, None, None, [("user", odd), ("assistant", "ok")]), (3, None, None, None)],
        "conv_id long, prompt string, response string, messages array<struct<role:string,content:string>>")
    read = format_chats(mixed).select("conv_id", read_turns(formatted_text()).alias("turns")).collect()
    turns = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in read}
    assert turns[1] == turns[2] == [("user", odd), ("assistant", "ok")] and turns[3] == []


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32)
    vectors[500:900] = vectors[100]  # many copies of a query's vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (None, [1.0] * 16), (5300, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in nearest_neighbours(frame).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    hits = 0
    for q in range(0, 3000, 100):
        apart = np.sqrt(((vectors.astype(float) - vectors[q]) ** 2).sum(axis=1))
        true = [i for i in np.lexsort((np.arange(3000), apart)) if i != q][:10]
        hits += len({*true} & {*got[q]})
    assert sorted(got) == list(range(0, 3000, 100)) and hits >= 0.9 * 300
    assert got[100] == list(range(500, 510))
    assert nearest_neighbours(frame.limit(0)).count() == 0


def test_main_text_of_pages(spark):
    # Made-up pages of one host: the notice has no telling name but never changes.
    page = ("<html><head><title>t</title></head><body><nav><a>Home</a></nav><div id=x1>Same on all pages</div>"
            "<div><h1>Head {0}</h1><p>One &amp; <b>tw</b>o {0}<p>Three\n  {0}</div><script>var t='</p>'</script>"
            "<div class='comments'><p>nice</p></div><footer>f</footer>")
    rows = [(i, "https://host.example/a", page.format(i)) for i in range(12)]
    rows += [(100, None, None), (101, "https://other.example", ""), (102, "x", "<article>a < b<br>c</article>rest <p")]
    got = {r["page_id"]: r["text"] for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Head {i}\nOne & two {i}\nThree {i}" for i in range(12))
    assert (got[100], got[101], got[102]) == ("", "", "a < b c")


@pytest.mark.parametrize("page,texts", [
    ("<div class='content has-sidebar'><h1>Head</h1><p>Text</div>", ["Head", "Text"]),
    ("<article class='post comments-open'><header class='entry-header'><h1>Head</h1></header>Text</article>", ["Head", "Text"]),
    ("<div class='page sidebar'><main><div class='banner'><h1>Head</h1>Buy</div>Text</main></div>", ["Head", "Text"]),
    ("<article class='social'><div class=header><h2>Head</h2></div>Text<div class=related><h2>More</h2></div></article>",
     ["Head", "Text"]),
    ("<main>Text<div id=comments><article class='comment-body'>Nice</article></div></main>", ["Text"]),
    ("<article>Text</article><div class=comments><article>Nice</article></div>", ["Text"]),
    ("<div id='cookie-banner'>We use cookies</div><div class='ad-300'>Buy</div><ul class='main-menu'><li>Home</ul>Text", ["Text"]),
    ("<p>One <span class='ad'>Buy <span>now</span> here</span>two <button>Copy</button>three", ["One two three"]),
    ("<p>One <button><p>Copy</p></button>two<p>Three <span class=ad>Buy<p>Four", ["One", "two", "Three", "Four"]),
])
def test_names_mark_boilerplate_but_never_the_article(page, texts):
    # Made-up pages.
    assert [b.text for b in page_blocks(page)] == texts


def test_fixed_texts_of_a_host_are_template(spark):
    # Made-up pages: no name gives the menu, the notice or the optional offer away.
    def page(i: int) -> str:
        menu = "".join(f"<li{' class=here' if i % 3 == k else ''}>{t}" for k, t in enumerate(("Home", "About", "Help")))
        offer = "<div class=extra><p>Join us<p>Only today</div>" if i % 2 else ""
        teasers = "".join(f"<div class=item><p>Item {i} {k}</p><p>Read on</p></div>" for k in range(i % 4))
        return (f"<body class='p-{i}'><ul class=links>{menu}</ul><div id=post-{i}><p>First {i}<p>All rights reserved"
                f"<p>{'Even' if i % 2 == 0 else 'Odd'} last</div>{offer}{teasers}")

    rows = [(i, "https://host.example/a", page(i)) for i in range(40)]
    got = {r["page_id"]: r["text"].split("\n") for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: [f"First {i}", "Even last" if i % 2 == 0 else "Odd last", *(f"Item {i} {k}" for k in range(i % 4))]
                   for i in range(40)}


def test_chat_layouts_by_preference(spark):
    # Made-up records.
    names = ("system", "prompt", "instruction", "input", "response", "output", "messages")
    said = [("user", "Hi"), ("assistant", "Yes"), ("user", "More")]
    cases = [
        ({"instruction": "Do", "response": "Done"}, [("user", "Do"), ("assistant", "Done")]),
        ({"instruction": "Do", "input": "it", "response": "Done"}, [("user", "Do\n\nit"), ("assistant", "Done")]),
        ({"prompt": "Hi", "messages": said}, said),
        ({"prompt": "Hi", "response": "Yes", "messages": []}, [("user", "Hi"), ("assistant", "Yes")]),
        ({"system": "Be kind", "prompt": "Hi", "response": "Yes"}, [("system", "Be kind"), ("user", "Hi"), ("assistant", "Yes")]),
        ({"system": "Be kind", "messages": [("system", "Be kind"), *said]}, [("system", "Be kind"), *said]),
        ({"prompt": "Nobody answers"}, None),
        ({"messages": []}, []),
    ]
    records = spark.createDataFrame(
        [(i, *(r.get(n) for n in names)) for i, (r, _) in enumerate(cases)],
        "conv_id long, " + ", ".join(f"{n} string" for n in names[:-1]) + ", messages array<struct<role:string,content:string>>")
    read = format_chats(records).select("conv_id", read_turns(formatted_text()).alias("turns")).collect()
    got = {r["conv_id"]: r["turns"] and [tuple(t) for t in r["turns"]] for r in read}
    assert got == {i: turns for i, (_, turns) in enumerate(cases)}
    assert [r["conv_id"] for r in records_without_layout(records).collect()] == [6]


def test_small_hosts_have_templates_too(spark):
    # Made-up pages: a host with a fixed menu, and one with edited copies of a single article.
    menu = "<ul><li>Home<li>About<li>Help</ul>"
    rows = [(i, "https://small.example/a", f"{menu}<p>{prose(i, 30)}") for i in range(5)]
    copied = "\n".join(prose(k, 30) for k in range(4))
    rows += [(10 + i, "https://copies.example/a", "<p>" + copied.replace("\n", "<p>") + f"<p>Seen {i}") for i in range(5)]
    got = {r["page_id"]: r["text"] for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: prose(i, 30) for i in range(5)} | {10 + i: f"{copied}\nSeen {i}" for i in range(5)}
