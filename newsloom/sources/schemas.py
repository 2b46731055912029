"""Schema definitions for the input tables."""

LOG_COLUMNS = ("impression_id", "user_id", "log_time", "history", "impressions")
NEWS_COLUMNS = (
    "news_id",
    "category",
    "subcategory",
    "title",
    "abstract",
    "url",
    "title_entities",
    "abstract_entities",
)

LOG_SCHEMA = "impression_id bigint, user_id string, log_time string, history string, impressions string"
NEWS_SCHEMA = ", ".join(f"{name} string" for name in NEWS_COLUMNS)
LINES_SCHEMA = "line_no bigint, line string"

TABLE_SCHEMAS = {
    "behaviors": LOG_SCHEMA,
    "dev_behaviors": LOG_SCHEMA,
    "news": NEWS_SCHEMA,
    "dev_news": NEWS_SCHEMA,
    "behavior_lines": LINES_SCHEMA,
    "news_lines": LINES_SCHEMA,
    "entity_vec_lines": LINES_SCHEMA,
    "relation_vec_lines": LINES_SCHEMA,
    "ranked_lists": "user_id string, ranker string, entries array<struct<news_id: string, score: double>>",
    "weight_configs": "config_name string, tfidf double, entity double, als double, knowledge double",
    "stop_words": "word string",
}
