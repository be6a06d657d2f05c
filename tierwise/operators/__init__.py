"""DataFrame-to-DataFrame stages of the scoring job and of the portfolio screen."""
