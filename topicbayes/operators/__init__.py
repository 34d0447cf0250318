"""DataFrame operators: documents, labels, counts, the model, scoring and evaluation."""
