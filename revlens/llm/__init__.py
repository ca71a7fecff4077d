"""Training-data preparation: de-duplication, filtering, tokenising and packing of documents."""
