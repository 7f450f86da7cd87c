"""Detection of bots and fraudulent accounts."""
