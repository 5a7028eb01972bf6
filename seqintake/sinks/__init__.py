"""Sinks: FASTQ files, digests, documents, mapping store, ledger and delivery."""
