"""DataFrame-to-DataFrame transforms; each module groups one area of analysis."""
