SELECT data FROM pulled_messages
