"""Text-corpus preparation: cleaning, deduplication, mixing and encoding of documents."""
