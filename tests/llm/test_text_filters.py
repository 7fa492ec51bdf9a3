"""Line removal, quality rules, benchmark search and page extraction on small rows."""

import random
import time

import numpy as np

from taxlens.llm import decontamination, html_text, line_dedup, pii, quality_rules


def sentence(rng, n=12):
    return " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(n))


def test_recurring_lines_stay_in_one_document(documents):
    rng = random.Random(1)
    own = [sentence(rng) for _ in range(6)]
    notice = "This page was last changed on {} by the editors of the site"
    rows = [(i, f"{own[i]}\n{notice.format(f'{i}.5.2020')}\nYes.") for i in range(6)]
    rows += [(10, None), (11, ""), (12, own[0]), (None, "\n\n")]
    found = {r["row"]["doc_id"]: r for r in line_dedup.drop_recurring_lines(documents(rows)).collect()}
    assert len(found) == len(rows)
    texts = [r["text"] or "" for r in found.values()]
    assert sum("last changed" in t for t in texts) == 1
    assert all(sum(line in t for t in texts) == 1 for line in own)
    assert all("Yes." in found[i]["text"] for i in range(6))
    assert found[10]["text"] is None and found[11]["text"] == "" and found[None]["text"] == "\n\n"
    assert line_dedup.drop_recurring_lines(documents([])).count() == 0


def test_repeated_rows_keep_the_same_lines(documents):
    line = "one line of a document that was stored twice by mistake"
    found = line_dedup.drop_recurring_lines(documents([(1, line), (1, line)])).collect()
    assert [r["text"] for r in found] == [line, line]


def test_lines_with_fields_anywhere_recur(documents):
    rng = random.Random(5)
    notices = ["This short piece was written by {} for our weekly letter and later filed under {} here",
               "{} wrote this short piece for the weekly letter of our town and its {} readers",
               "本站所有文章均由编辑部整理发布未经许可不得转载"]
    names, fields = ["Anna", "Boris", "Clara"], ["Politics", "Sports"]
    rows = [(i, "\n".join([sentence(rng), *[n.format(names[i % 3], fields[i % 2]) for n in notices]])) for i in range(6)]
    found = line_dedup.drop_recurring_lines(documents(rows)).collect()
    assert sorted(r["n_dropped"] for r in found) == [0, 3, 3, 3, 3, 3]
    assert all(r["text"].startswith(r["row"]["text"].split("\n")[0]) for r in found)


def test_text_counts_follow_their_definition():
    text = "a b c d e f\n\na b c d e f\n#x $y\n\n"
    words = text.split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert quality_rules.measure(text) == (len(words), sum(map(len, words)), 2, 1, len(inside))
    assert quality_rules.measure(None) == quality_rules.measure("") == (0, 0, 0, 0, 0)


def test_rules_adapt_to_the_source(documents):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 60 + i % 20)) for i in range(300)]
    odd = [(1000, " ".join(["#$%&|<>*" * 4] * 3 + [sentence(rng, 60)])), (1001, None), (1002, ""), (1003, "too short")]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(documents(rows + odd)).collect()}
    assert sum(kept[i] for i, _ in rows) >= 295
    assert not any(kept[i] for i, _ in odd)
    assert quality_rules.judge(documents([])).count() == 0


def test_a_narrow_source_rejects_what_is_far_from_it(documents):
    rng = random.Random(6)
    rows = [(i, " ".join(w + "x" * (rng.random() < 0.2) for w in sentence(rng, 100).split())) for i in range(300)]
    far = (1000, " ".join(w + "xy" for w in sentence(rng, 100).split()))
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(documents([*rows, far])).collect()}
    assert not kept[1000] and sum(kept.values()) >= 295


def test_edited_benchmark_items_are_found(spark, documents):
    rng = random.Random(3)
    items = [(i, sentence(rng, 20 + i)) for i in range(10)]
    rows = []
    for i, text in items:
        words = text.split()
        words[5] = "changed"
        del words[11]
        rows.append((i, f"{sentence(rng, 200)} {' '.join(words).upper()}, {sentence(rng, 100)}"))
    clean = [(100 + i, sentence(rng, 300)) for i in range(10)] + [(200, None), (201, "")]
    benchmark = spark.createDataFrame([*items, (50, None), (51, " ")], "item_id long, text string")
    found = {r["row"]["doc_id"]: [x["item_id"] for x in r["leaks"]]
             for r in decontamination.find_leaks(documents(rows + clean), benchmark).collect()}
    assert found == {i: [i] for i, _ in rows} | {i: [] for i, _ in clean}
    assert decontamination.find_leaks(documents(clean), benchmark.limit(0)).count() == len(clean)


def test_site_templates_and_marked_parts_leave_the_text(spark):
    rng = random.Random(4)
    own = [sentence(rng, 40) for _ in range(30)]
    page = ("<html><head><title>t</title><style>p {{}}</style></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='x1'><p>Read our daily letter with the news of the town.</p></div>"
            "<article><h1>Title {0}</h1><p>{1} &amp; more</p></article><script>var a;</script></body></html>")
    rows = [(i, f"https://site.example/{i}", page.format(i, t), "r") for i, t in enumerate(own)]
    rows += [(100, "https://site.example/n", None, "r"), (101, None, "", "r"), (102, None, "<p>unclosed <b>text", "r")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, row string")
    found = {r["row"]["page_id"]: r["text"] for r in html_text.extract(pages).collect()}
    assert found == {i: f"Title {i}\n\n{t} & more" for i, t in enumerate(own)} | {100: "", 101: "", 102: "unclosed text"}
    assert html_text.extract(pages.limit(0)).count() == 0


def test_names_are_replaced_after_capitals_and_when_shortened(documents):
    # People and texts are made up for this test.
    texts = ["Yesterday Maria Keller called. Ms Keller said that Maria was late.", "Herr Thomas Brandner and KELLER met.",
             "Keller is a place here."]
    found = {r["row"]["doc_id"]: r for r in pii.pseudonymize(documents(list(enumerate(texts))), "k").collect()}
    given, surname = found[0]["text"].split()[1:3]
    assert found[0]["text"] == f"Yesterday {given} {surname} called. Ms {surname} said that {given} was late."
    assert "Keller" not in found[0]["text"] and found[0]["n_replaced"] == 3
    assert found[1]["text"].startswith("Herr ") and "Brandner" not in found[1]["text"]
    assert found[2]["text"] == texts[2] and found[2]["n_replaced"] == 0


def texts_of(spark, htmls):
    rows = [(i, f"https://site.example/{i}", h) for i, h in enumerate(htmls)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["row"]["page_id"])]


def test_copies_of_a_page_are_no_template(spark):
    rng = random.Random(7)
    own = [sentence(rng) for _ in range(3)]
    page = "<body>" + "".join(f"<p>{x}</p>" for x in own) + "</body>"
    assert texts_of(spark, [page] * 4 + [f"<nav>Print {i}</nav>{page}" for i in range(4)]) == ["\n\n".join(own)] * 8


def test_names_that_only_mention_a_purpose_stay():
    text = "The main text of this page is longer than the rest of it."
    page = (f'<div class="content with-sidebar"><h2 id="related-work">Related work</h2><h2 id="search">Search</h2><p>{text}</p></div>'
            '<div class="site-footer">Imprint</div><div class="x sidebar">Links</div>')
    assert html_text.main_text(page) == f"Related work\n\nSearch\n\n{text}"
    assert html_text.main_text(f'<div class="widget"><p>{text}</p></div><p>More</p>') == f"{text}\n\nMore"


def test_long_notices_leave_short_pages(spark):
    notice = "This notice stands on every page of the site and is longer than the text of the page itself."
    assert texts_of(spark, [f"<p>Short text {i}</p><p>{notice}</p>" for i in range(6)]) == [f"Short text {i}" for i in range(6)]


def test_a_shortened_item_is_found_at_the_end_of_the_last_text():
    rng = random.Random(8)
    items = [(i, sentence(rng, 24)) for i in range(40)]
    benchmark = decontamination.Benchmark(items)
    texts = [" ".join(w for k, w in enumerate(text.split()) if k not in (20, 21, 22, 23)) for _, text in items]
    alone = [benchmark.search([t])[0] for t in texts]
    assert alone == benchmark.search(texts)
    assert sum([x["item_id"] for x in found] == [i] for i, found in enumerate(alone)) >= 36


def test_each_pass_over_the_benchmark_adds_its_items(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "WORDS_PER_PASS", 30)
    sent, search = [], decontamination._search
    monkeypatch.setattr(decontamination, "_search", lambda b: sent.append(len(b.value.items)) or search(b))
    rng = random.Random(9)
    items = [(i, sentence(rng, 20)) for i in range(5)]
    docs = documents([(1, f"{items[0][1]} {items[4][1]}"), (1, f"{items[0][1]} {items[4][1]}"), (2, "nothing")])
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    leaks = sorted([x["item_id"] for x in r["leaks"]] for r in found.collect())
    assert leaks == [[], [0, 4], [0, 4]] and sent == [2, 2, 1]
    assert "ArrowEvalPython" not in found._jdf.queryExecution().toString()


def test_comments_and_sidebars_leave_at_any_size():
    # Readers' comments are made up for this test.
    text, long = "The article itself is short.", "A reader wrote far more than the article has. " * 9
    assert html_text.main_text(f'<article><p>{text}</p><section class="comments"><p>{long}</p></section></article>') == text
    assert html_text.main_text(f'<article><p>{text}</p></article><article class="comment-body"><p>{long}</p></article>') == text
    assert html_text.main_text(f'<div><p>{text}</p></div><div class="sidebar"><p>{long}</p></div>') == text
    assert html_text.main_text(f'<div class="right-sidebar"><p>{text}</p></div><footer>Imprint</footer>') == text


def test_all_articles_and_pages_inside_a_form_stay():
    assert html_text.main_text("<div><article><p>One</p></article><article><p>Number two</p></article></div>") == "One\n\nNumber two"
    assert html_text.main_text("<body><form><nav>Menu</nav><div><p>Whole page</p><select><option>a</select></div></form>") == "Whole page"
    assert html_text.main_text("<form><p>Whole page</p><button>Send</button></form>") == "Whole page"
    assert html_text.main_text("<p>Text</p><form><p>Your name</p><input></form>") == "Text"


def test_broken_pages_take_linear_time():
    start = time.process_time()
    n = 100_000
    for page in ("<a " * n, "<!a" * n, "<div>" * n + "</section>" * n, "<i>" * n + "<p>" * n, f"<p {'a' * n}>x", '<a "' * n):
        html_text.main_text(page)
    assert time.process_time() - start < 30
    assert html_text.main_text("<p title=it's>Text</p>") == "Text"


def test_edited_items_of_any_length_are_found():
    rng = random.Random(10)
    for width in (10, 20, 21, 50, 100):
        items = [(i, sentence(rng, width)) for i in range(30)]
        benchmark = decontamination.Benchmark(items)
        for kind in ("change", "insert", "delete"):
            texts = []
            for _, item in items:
                ws = item.split()
                for at in rng.sample(range(width), width // 5):
                    ws[at] = {"change": "new", "insert": f"{ws[at]} new", "delete": ""}[kind]
                texts.append(f"{sentence(rng, 60)} {' '.join(ws)} {sentence(rng, 60)}")
            found = benchmark.search(texts)
            for i, text in enumerate(texts):
                # The exhaustive search looks at every stretch of the text.
                numbers = np.array([benchmark.numbers.get(w, -1) for w in decontamination.words(text)])
                edits, end = decontamination.best_match(benchmark.items[i][1], numbers)
                assert found[i] in ([], [{"item_id": i, "word": end, "edits": edits}])
            assert sum(map(bool, found)) >= 27, (width, kind)
