"""Jobs that extract text, category and entity features from the catalogue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, size

from newsloom.functions.vectors import round_vector
from newsloom.operators import catalogue, hashed_text, knowledge, vocabulary
from newsloom.operators.graph_rank import rank_entities
from newsloom.plans import steps
from newsloom.plans.settings import DEFAULTS, Settings
from newsloom.runtime import run_in_parallel
from newsloom.sources.dataset import Dataset
from newsloom.sources.model_store import SavedModel, save_model, text_artifacts
from newsloom.sources.outputs import KeyedTable, Table


def clean_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase titles and abstracts, and strip URLs and special characters."""
    cleaned = catalogue.clean_columns(
        Dataset(spark, data_dir).articles(), ["title", "abstract"]
    )
    return cleaned.select("news_id", "title_clean", "abstract_clean")


def category_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode categories and subcategories as integers, and write both label dictionaries."""
    data = Dataset(spark, data_dir, output_dir)
    columns = ["category", "subcategory"]
    labels = data.table("news").select("news_id", *columns)

    def write_dictionary(column: str) -> DataFrame:
        return Table(spark, f"{data.output}/{column}_codes").replace(
            catalogue.build_label_dictionary(labels, column)
        )

    articles = labels.distinct()
    for column, dictionary in zip(
        columns,
        run_in_parallel(spark, *(partial(write_dictionary, name) for name in columns)),
    ):
        articles = catalogue.encode_labels(articles, column, dictionary)
    return articles.select("news_id", *columns, "category_code", "subcategory_code")


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every article with the hashed text model's tokenizer."""
    data = Dataset(spark, data_dir)
    return hashed_text.tokenize(data.articles(), data.stop_words())


def hashed_tfidf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the hashed text model and its vectors, and return the vectors as (article, bucket, weight) rows."""
    data = Dataset(spark, data_dir, output_dir)
    model, vectors = steps.fit_catalogue_text_model(data, settings)
    saved_model = save_model(
        spark, f"{data.output}/text_model", text_artifacts(model, vectors)
    )
    return hashed_text.explode_vectors(saved_model.table("text/vectors"))


def text_model_build_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate and save the hashed text model, and report the size and sparsity of the saved matrix."""
    data = Dataset(spark, data_dir, output_dir)
    model, vectors = steps.fit_catalogue_text_model(data, settings)
    hashed_text.validate_one_vector_per_article(vectors, data.table("news"))
    saved_model = save_model(
        spark, f"{data.output}/text_model", text_artifacts(model, vectors)
    )
    return hashed_text.matrix_statistics(
        saved_model.table("text/vectors"), model.buckets
    )


def featurize_new_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert text features for the dev split's articles, using the saved model without refitting.

    The model is fitted on the training catalogue only if the feature table does not exist yet.
    """
    data = Dataset(spark, data_dir, output_dir)
    features_dir = f"{data.output}/text_features"
    feature_table = KeyedTable(spark, f"{features_dir}/vectors", "news_id")
    if not feature_table.versions():
        model, vectors = steps.fit_catalogue_text_model(data, settings)
        save_model(spark, f"{features_dir}/model", text_artifacts(model))
        feature_table.replace(vectors)
    new_vectors = (
        SavedModel(spark, f"{features_dir}/model")
        .text()
        .transform(data.articles("dev_news"))
    )
    return hashed_text.explode_vectors(feature_table.upsert(new_vectors))


def vocabulary_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the most frequent unigrams and bigrams with their inverse document frequencies."""
    data = Dataset(spark, data_dir, output_dir)
    fitted_vocab = vocabulary.fit_vocabulary(
        vocabulary.extract_article_terms(data.articles(), data.stop_words())
    )
    return Table(spark, f"{data.output}/vocabulary").replace(fitted_vocab)


def vocabulary_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's L2-normalized TF-IDF weights over the explicit vocabulary."""
    return steps.vocabulary_weights(Dataset(spark, data_dir)).drop("term_index")


def knowledge_graph_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the edges between articles and the entities they mention."""
    data = Dataset(spark, data_dir, output_dir)
    edges = knowledge.build_graph_edges(
        knowledge.extract_entity_sets(data.articles()),
        steps.entity_embeddings(data).vectors,
    )
    table = Table(spark, f"{data.output}/graph_edges")
    return table.replace(edges.filter(isnotnull("entity_id")))


def article_entity_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each article's mean entity embedding as the entity model, and return the saved features."""
    data = Dataset(spark, data_dir, output_dir)
    features = steps.entity_features(data)
    saved_model = save_model(
        spark, f"{data.output}/entity_model", {"entity/features": features}
    )
    return saved_model.table("entity/features").select(
        "news_id",
        size("entities").alias("entity_count"),
        "known_count",
        round_vector("vector").alias("vector"),
    )


def entity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each article's entities by the norm of their embeddings."""
    data = Dataset(spark, data_dir)
    return knowledge.compute_entity_norms(
        knowledge.extract_entity_sets(data.articles()),
        steps.entity_embeddings(data).vectors,
    )


def entity_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score entities by propagating user clicks over the article-entity graph."""
    data = Dataset(spark, data_dir)
    return rank_entities(
        knowledge.extract_entity_sets(data.articles()), steps.load_interactions(data)
    )
