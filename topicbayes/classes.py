"""The class list of the news topic model.

The four top-level news topics, in the order that is both the column order of
the saved model files and the tie-breaking order of the classifier.
"""

TOPIC_CLASSES: tuple[str, ...] = ("CCAT", "ECAT", "MCAT", "GCAT")
