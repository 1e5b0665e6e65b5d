"""DataFrame operators: normalisation, touches, sessions, credit, metrics, audits."""
