"""DataFrame-to-DataFrame operators; each works on batch and, where it can, streaming input."""
