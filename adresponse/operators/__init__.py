"""DataFrame operators over impressions, encoded features and scores."""
