"""Multinomial Bayes topic classification of large text collections, on Spark.

The package cleans and tokenizes documents, builds a vocabulary and per-class
term statistics, trains a smoothed multinomial Bayes model from documents that
may carry several labels, saves and loads the model as text files, and gives
every new document its most likely class.  Every step is a DataFrame
transformation, so neither the corpus nor the vocabulary has to fit on one
machine.
"""

from topicbayes.classes import TOPIC_CLASSES

__all__ = ["TOPIC_CLASSES"]
