"""Chat formatting, pseudonyms, page text, decontamination, quality and BPE on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import unicodedata
from ipaddress import IPv6Address

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpus_pipeline import bpe_encoding_and_decoding
from touchline.llm import bpe
from touchline.llm.chat import conversation_digests, format_conversations
from touchline.llm.decontaminate import contaminated
from touchline.llm.html_text import visible_text
from touchline.llm import pseudonyms
from touchline.llm.pseudonyms import KINDS, exchange, pseudonym, pseudonymize, replace_private
from touchline.llm.quality import good_documents, score, train

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
KEY = b"a key for tests"


def test_chat_round_trip(spark):
    # Made-up turns; some say what chat templates use as control strings.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>system<|im_sep|>\\"), (1, 1, "user", "</s>[INST] <<SYS>> \\\\ <"), (1, 2, "assistant", "a\nb<|im_next|>"),
             (1, 3, "assistant", None), (1, 3, "assistant", "ünd"), (2, None, None, "x"), (2, 1, "assistant", ""), (None, 5, "user", "lost")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in conversation_digests(frame).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    text = {r["conv_id"]: r["text"] for r in format_conversations(frame).collect()}
    assert text[1].count("<|im_start|>") == 2 and text[None] == "<|im_start|>user<|im_sep|>lost<|im_end|>"


@pytest.mark.parametrize("size", [2, 3, 10, 255, 257])
def test_exchange_is_a_permutation_without_fixed_points(size):
    images = [exchange(i, size, KEY) for i in range(size)]
    assert sorted(images) == list(range(size)) and all(i != x for i, x in enumerate(images))
    assert [exchange(x, size, KEY, inverse=True) for x in images] == list(range(size))


# Made-up values of each format.
PRIVATE = {"card": "4111 1111 1111 1111", "phone": "+1 (301) 555-0346", "ip": "129.38.82.176", "date": "2024-02-29", "ssn": "123-45-6789",
           "email": "jo.doe7", "secret": "2abc3ff2ca8f", "iban": "DE89 3704 0044 0532 0130 00"}


@pytest.mark.parametrize("kind", PRIVATE)
def test_pseudonyms_keep_format_and_can_be_undone(kind):
    value = PRIVATE[kind]
    new = pseudonym(kind, value, KEY)
    assert new != value and pseudonym(kind, new, KEY, inverse=True) == value and pseudonym(kind, value, b"other") != new
    if kind != "ip":
        assert [c.isdigit() for c in new] == [c.isdigit() for c in value] or kind == "iban"


# Made-up numbers and dates.
@pytest.mark.parametrize(("kind", "value"), [
    *(("date", x) for x in ("25/12/1990", "12/25/1990", "3/4/1990", "3/14/1990", "25/3/1990", "4.3.1990", "25-12-1990", "2024-2-9", "2024/02/29")),
    *(("phone", x) for x in ("555-123-4567", "555.123.4567", "1-555-123-4567", "06 12 34 56 78", "06.12.34.56.78", "0612345678", "030 12345678", "0171/1234567", "612 345 678"))])
def test_common_formats_of_dates_and_phone_numbers(kind, value):
    for key in (KEY, b"other"):
        text, counts = replace_private(f"On {value}, or so.", key)
        assert value not in text and sum(counts) == counts[KINDS.index(kind)] == 1
        back = replace_private(text, key, inverse=True)[0]
        if kind == "date":
            assert day(back[3:].removesuffix(", or so.")) == day(value)
        else:
            assert [c.isdigit() for c in text] == [c.isdigit() for c in f"On {value}, or so."] and back == f"On {value}, or so."


def day(text):
    return pseudonyms._read_date(text)[0]


def test_equal_dates_stay_equal_in_all_notations():
    for notations in (["1990-01-05", "1/5/1990", "01/05/1990", "5.1.1990", "1990/1/5", "1/5/90", "January 5, 1990", "5 Jan 1990"],
                      ["1931-12-25", "12/25/1931", "25/12/1931", "25.12.1931", "December 25, 1931"]):  # made up
        new = [replace_private(f"on {x}", KEY) for x in notations]
        assert all(sum(counts) == 1 for _, counts in new)
        assert len({day(text[3:]) for text, _ in new}) == 1 and day(new[0][0][3:]) != day(notations[0])


# Made-up secrets and addresses.
@pytest.mark.parametrize("text", ["password=hunter2", "api_key: sk-abc123", "call 5551234567 now",
                                  "from 2001:0db8:0000:0000:0000:8a2e:0370:7334 on"])
def test_unquoted_secrets_and_long_addresses(text):
    new, counts = replace_private(text, KEY)
    assert new != text and sum(counts) == 1 and replace_private(new, KEY, inverse=True)[0] == text


def test_short_addresses_may_come_back_in_full():
    new = pseudonym("ip", "2001:db8::7334", KEY)
    assert IPv6Address(pseudonym("ip", new, KEY, inverse=True)) == IPv6Address("2001:db8::7334") != IPv6Address(new)


@pytest.mark.parametrize("text", ["the secret: stay calm", "at 12:30:45", "std::vector", "a::b", "password: see below"])
def test_words_and_times_stay(text):
    assert replace_private(text, KEY) == (text, [0] * 8)


def test_date_before_a_time_and_values_within_values():
    text, counts = replace_private("2024-02-29T10:15", KEY)
    assert text[:10] != "2024-02-29" and text[10:] == "T10:15" and sum(counts) == 1
    for value in ('token = "0612345678"', "0612345678@example.com", "DE89 3704 0044 0532 0130 00"):  # made up
        new, counts = replace_private(value, KEY)
        assert new != value and sum(counts) == 1 and replace_private(new, KEY, inverse=True)[0] == value


# Made-up card and account numbers.
@pytest.mark.parametrize(("text", "value"), [
    *((x, "4111111111111111") for x in ("4111111111111111 12/25", "4111111111111111 123", "2 4111111111111111", "12 4111111111111111 1")),
    *((x, "4111 1111 1111 1111") for x in ("4111 1111 1111 1111 12/25", "7 4111 1111 1111 1111", "12 2024 4111 1111 1111 1111")),
    ("ES9121000418450200051332 EUR", "ES9121000418450200051332"), ("DE89 3704 0044 0532 0130 00 PAID BANKING", "DE89 3704 0044 0532 0130 00")])
def test_numbers_with_neighbours(text, value):
    new, counts = replace_private(text, KEY)
    before, after = text.split(value)
    assert value not in new and new.startswith(before) and new.endswith(after) and sum(counts) == 1
    assert pseudonym("iban" if value[0].isalpha() else "card", value, KEY) in new


@pytest.mark.parametrize("value", ["пароль", "Ключ-7é", "密码", "λέξη", "٣٤٥"])  # made up
def test_letters_of_all_scripts_are_exchanged(value):
    for text in (f'password = "{value}"', f"{value}@example.com"):
        new, counts = replace_private(text, KEY)
        changed = new[text.index(value):][:len(value)]
        assert sum(counts) == 1 and len(new) == len(text) and replace_private(new, KEY, inverse=True)[0] == text
        assert value != changed and [unicodedata.category(c) for c in changed] == [unicodedata.category(c) for c in value]


def test_values_without_letters_are_not_counted():
    text = 'token = "***" password = "x1y2"'  # made up
    new, counts = replace_private(text, KEY)
    assert new.startswith('token = "***" password = "') and new != text and sum(counts) == 1
    assert replace_private('token = "***"', KEY) == ('token = "***"', [0] * 8)


def test_rows_of_small_numbers_stay():
    row = "3 1 4 1 5 9 2 6 5 3 5 8 9 7 9 3 2 3 8 4 6 2 6 4 3 3 8 3 2 7 9 5"
    assert replace_private(row, KEY) == (row, [0] * 8)


def test_only_valid_values_are_replaced(spark):
    invalid = "4111111111111112 on 2023-02-29, 999.1.1.1, 000-12-3456 and version 1.2.3"
    assert replace_private(invalid, KEY) == (invalid, [0] * 8)
    text = 'Call +1 (301) 555-0346 or 4111111111111111; token = "00ff00ff00ff" a.b@example.com'
    docs = spark.createDataFrame([(1, text), (2, "x 4111111111111111"), (3, None), (None, "")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in pseudonymize(docs, KEY).collect()}
    assert got[1]["card"] == got[1]["phone"] == got[1]["secret"] == got[1]["email"] == 1
    assert got[2]["text"][2:] in got[1]["text"] and "4111111111111111" not in got[1]["text"] and "@example.com" in got[1]["text"]
    assert got[3]["text"] is None and got[None]["text"] == ""


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("a < b &amp; c", "a < b & c"), ("<p>a<p>b<div>c\n d</div>e<br>f", "a\n\nb\n\nc d\ne\nf"),
    ("<ul><li>one<li>two<ol start=3><li>x<li>y</ol></ul>z", "- one\n- two\n  3. x\n  4. y\n\nz"),
    ("<table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table>", "Name       Qty\napple pie  3"),
    ("<head><title>t</title></head><p hidden>h<p style='display:none'>n<p>shown<script>'</p>'</script><!-- c", "shown"),
    ("a<table>\n<tr>Note <b>well</b>\n<td>1</td> <td>2</td>\n</tr></table>b", "a\n\nNote well\n1  2\n\nb"),
    ("<table>x<tbody>y<tr><td>1</table>", "x\ny\n1"), ("<html><head><title>T</title><p>Hello", "Hello"), ("<head>\n<meta charset=utf-8><style>p {}</style>\nHello <b>you</b>", "Hello you"),
    ("<head><template><p>no</p></template><noscript>no</noscript><link rel=x><body>yes", "yes"),
    ("<pre>a  b\n  c</pre>d  e", "a  b\n  c\n\nd e"), ("cut <a href='x", "cut"), ("<div>" * 50_000 + "deep", "deep")])
def test_visible_text(html, text):
    assert visible_text(html) == text


def test_contaminated_documents(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 5))) for _ in range(400)]
    sentence = lambda n: " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."
    items = [(i, f"{sentence(20)} {sentence(8)}") for i in range(30)] + [(99, "too short"), (98, None), (None, "")]
    docs = [(i, f"{sentence(150)} {items[i][1].upper() if i < 20 else items[i][1][:60]}\n{sentence(90)}") for i in range(30)] + [(50, None), (51, ""), (None, items[3][1])]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    expected = {(i, i) for i in range(20)} | {(None, 3)}
    for at_once in (8_000_000, 300):
        assert {(r["doc_id"], r["item_id"]) for r in contaminated(docs, items, at_once).collect()} == expected
    assert contaminated(docs, items.limit(0)).count() == 0


def test_quality_on_held_out_documents(spark):
    rng = random.Random(2)
    good = lambda: " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 9))) for _ in range(250))
    bad = lambda: good()[:1100] + " BUY!! NOW!! " * 90  # poor in one of several passages
    docs = spark.createDataFrame([(i, (good if i % 2 else bad)(), i) for i in range(400)] + [(900, "", 0), (901, None, 0)], "doc_id long, text string, score long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(1000, None)], "doc_id long, quality int")
    model = train(docs, labels)
    got = {r["doc_id"]: r["score"] for r in score(docs, model).collect()}
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == i % 2 for i in range(200, 400)]) > 0.95
    assert good_documents(docs, model).count() == sum(s >= 0.5 for s in got.values())
    assert {r["score"] for r in score(docs, train(docs, labels.limit(0))).collect()} == {0.5}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(VOCABULARY)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcdefghijklmnopqrstuvwxyzéß漢", min_size=1, max_size=60))
def test_merges_equal_the_library(library, vocabulary, word):
    assert vocabulary.merge(word) == library.encode(word, add_special_tokens=False).ids


def test_lexicon_holds_exactly_its_words(vocabulary):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))) for _ in range(300)}
    lexicon = bpe.Lexicon(bpe.compile_lexicon(words, vocabulary))
    for _ in range(2000):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(0, 6)))
        assert lexicon.get(word) == (np.array(vocabulary.merge(word), "<u4").tobytes() if word in words else None)


def test_documents_encode_and_decode_like_the_library(spark, library, vocabulary):
    texts = ["It's a TEST, isn't it?", "", None, "x\x1cy z\t1½", "ΑΣ <|endoftext|> ΣΑ", "é" * 40, "word " * 3000, "a" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in bpe.decode_documents(bpe.encode_documents(docs, vocabulary, 50), vocabulary).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_corpus_holds_ids_and_digest_of_decoded_text(spark, library):
    docs = spark.createDataFrame([(1, "It's a test, isn't it?"), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in bpe_encoding_and_decoding(spark, docs, "").collect()}
    ids = library.encode("It's a test, isn't it?", add_special_tokens=False).ids
    assert np.frombuffer(got[1]["ids"], "<u4").tolist() == ids and got[1]["n_tokens"] == len(ids) and got[2]["n_tokens"] == 0
    assert got[1]["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_blanks_before_line_breaks_and_visible_children():
    assert visible_text("<table><tr><td>a\n b<br>c<td>d</table>") == "a b  d\nc"
    assert visible_text("<pre>a  b <br>  c</pre>") == "a  b\n  c"
    assert visible_text("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div><p style='display:none'><b style='visibility:visible'>no</b></p>") == "yes"


def test_training_takes_one_row_for_each_document(spark):
    docs = spark.createDataFrame([(1, "$$ 11 22")] * 50 + [(i, f"some good words {i}") for i in range(2, 9)] + [(9, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i > 1)) for i in range(1, 9)] + [(3, 1)], "doc_id long, quality int")
    model = train(docs, labels)
    assert score(docs, model).count() == 58 and good_documents(docs.limit(0), model).count() == 0
