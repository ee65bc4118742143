"""Extract the main text of web pages using a graphical model over the DOM tree."""
