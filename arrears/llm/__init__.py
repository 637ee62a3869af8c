"""Preparation of text for language-model training: cleaning, deduplication,
mixing, tokenising, archiving, search and sharding, each as a Spark job."""
