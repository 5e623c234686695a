("(?:[^"\\]|\\.)*"|[^,"][^,]*|)
