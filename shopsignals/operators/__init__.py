"""DataFrame operators: sessions, hesitation, splits, baskets and rules, features,
recommenders, evaluation, offers, context and prompts."""
