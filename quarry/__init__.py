"""quarry: rating-prediction and linear-classification jobs on Spark DataFrames.

The library loads raw ratings text and LIBSVM text, validates and quarantines
bad lines, profiles and splits the data reproducibly, trains linear SVM and
logistic regression models and explicit or implicit matrix-factorization
models, scores held-out rows and evaluates them by exact ROC AUC and RMSE.
Every function takes and returns DataFrames; the caller owns the
SparkSession.
"""

__version__ = "0.1.0"
