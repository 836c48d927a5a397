"""Main text inside wrappers with misleading names, and notices and comments in unusual elements."""

import pytest

from martkit.llm import html_text

BODY = "The committee met on Tuesday to discuss the new bridge and its cost, and after a long debate it decided to build it next year."
MORE = "Work begins in spring, said the mayor, who expects about forty workers on site until the first snow of the following winter falls."
# Made-up remarks of readers and of the site.
REMARK = "I have lived here for thirty years and I can tell you that nobody needs another bridge over such a small and quiet river."


@pytest.fixture(scope="module")
def main_text(spark):
    tree = html_text.train_block_tree(spark)

    def extract(html):
        blocks = html_text.text_blocks(html)
        return " ".join(block[0] for block, row in zip(blocks, html_text.block_features(blocks)) if html_text.is_main(tree, row))

    return extract


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='content-sidebar-wrap'><article><p>{BODY}<p>{MORE}</article></div>",
        f"<div class='content-sidebar-wrap'><div><p>{BODY}<p>{MORE}</div></div>",
        f"<div class='layout has-sidebar'><main><p>{BODY}</p><p>{MORE}</p></main><div class=sidebar><p>{REMARK}</p></div></div>",
        f"<article><div class='market-share-report'><p>{BODY}</p></div><p>{MORE}</p></article>",
        f"<div class=page-header><article class='post header'><p>{BODY}</p><p>{MORE}</p></article></div>",
        f"<article><p>{BODY}</p><p class='notice'>{REMARK}</p><p>{MORE}</p></article>",
        f"<article><p>{BODY}</p><p>{MORE}</p><ol class='commentlist'><li>{REMARK}<li>{REMARK}</ol></article>",
        f"<article><p>{BODY}</p><p>{MORE}</p></article><article class='comment'><p>{REMARK}</p></article>",
        f"<article><p>{BODY}</p><ul><li class=comment><p>{REMARK}</p><li><p>{MORE}</p></ul></article>",
        f"<aside><article><p>{REMARK}</p></article></aside><article><p>{BODY}</p><p>{MORE}</p></article>",
        f"<article><p>{BODY}</p><p>{MORE}</p></article><section id=comments><article><p>{REMARK}</p></article></section>",
    ],
)
def test_layouts(main_text, page):
    assert main_text(f"<body>{page}</body>") == f"{BODY} {MORE}"


def test_empty_table(spark):
    assert html_text.extract_main_text(spark.createDataFrame([], "page_id int, html string")).collect() == []
