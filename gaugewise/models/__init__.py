"""Next-day forecasters: the tree learner, fits, searches and scoring with stored trees."""
