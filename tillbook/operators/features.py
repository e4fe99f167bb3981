"""Feature hashing for arrays of categorical values."""

from pyspark.ml.feature import HashingTF

NUM_HASH_FEATURES = 2**17


def build_feature_hasher(output_col: str) -> HashingTF:
    """Build a transformer that hashes the `traits` array into a binary feature vector.

    All features are used regardless of cardinality, and no vocabulary is collected. Fit downstream
    models without standardization, so that regularization shrinks the weights of rare features.
    """
    return HashingTF(
        inputCol="traits",
        outputCol=output_col,
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
