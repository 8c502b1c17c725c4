"""DataFrame-to-DataFrame operators over posts, words, graphs and sketches."""
