SELECT * FROM book_shares
