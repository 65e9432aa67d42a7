"""Machine learning jobs over the archive and the poll log.

Each prediction job trains on all data before a final holdout period, saves the model to a ``model``
directory, and uses the saved model to score the holdout period alongside the actual outcomes.
Training is skipped if the directory already contains a model.
"""
