"""The topic model packs multiple topics per word into each row for the join with titles."""

from linklore.models.topics import title_topic_classifier
from linklore.operators.words import WordRules
from tests.helpers import make_df, rows


def test_word_with_many_topics_is_packed_into_few_rows(spark, stored_tables):
    labels = [(page, f"topic{page // 5}") for page in range(100)]
    titles = make_df(
        spark,
        "page_id bigint, line string",
        [(page, f"list {topic}") for page, topic in labels],
    )
    topics = make_df(spark, "page_id bigint, topic string", labels)
    assert (
        rows(
            title_topic_classifier(titles, WordRules(" ", ["the"]), topics).drop(
                "held_out"
            )
        )
        == labels
    )
    model = [table for table in stored_tables if "word" in table.df.columns][-1]
    assert model.df.filter("word = 'list'").count() == 2
