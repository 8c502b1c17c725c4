"""Column-level building blocks: text cleaning, Porter stemming and text records."""
